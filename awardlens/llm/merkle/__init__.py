"""Merkle manifest for a corpus: a root hash that commits to every document, with a compact inclusion proof for each."""
