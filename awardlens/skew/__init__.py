"""Exact joins, ranks, medians and connected components for skewed data, where one key may hold most rows."""
