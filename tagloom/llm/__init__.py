"""Preparation of text corpora for training language models: deduplication, filters, privacy, sharding, packing and token files."""
