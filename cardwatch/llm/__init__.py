"""Operators for preparing text corpora at scale: language, duplicates, private data, mixing and tokens."""
