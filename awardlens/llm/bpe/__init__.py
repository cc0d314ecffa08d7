"""Byte-level BPE encoding and decoding that produces the same token IDs and text as the ``tokenizers`` library."""
