"""Operators for preparing text corpora: filtering, deduplication, mixing, tokenizing, sharding."""
