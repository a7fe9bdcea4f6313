"""Operators for preparing large text corpora: search, dedup, filtering, tokenising, packing."""
