"""Preparation of training corpora: filtering, deduplication, tokenising, sharding and packing."""
