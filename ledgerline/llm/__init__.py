"""Preparation of language-model training text: filtering, deduplication, tokens and packing."""
