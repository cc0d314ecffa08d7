"""Readers and writers for register tables, landed pages, rule files and scratch tables."""
