"""Preparation of training text for language models: filtering, deduplication, mixing, packing and archiving."""
