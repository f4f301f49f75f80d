"""Preparation of training text: language, duplicates, secrets, tokens, packing, search."""
