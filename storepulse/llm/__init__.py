"""Preparation of language-model training text: deduplication, filtering, extraction, tokens."""
