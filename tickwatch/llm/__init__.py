"""Preparation of text corpora: quality, duplicates, leaks, personal data, packing."""
