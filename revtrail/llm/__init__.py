"""Operators that prepare text corpora: filtering, deduplication, formatting, tokenising and packing."""
