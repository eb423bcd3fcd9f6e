"""Preparation of language-model training data: cleaning, deduplication, tokens, packing, shards, archives."""
