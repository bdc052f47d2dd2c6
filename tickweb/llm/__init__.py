"""Operators for preparing language-model training text: tokens, quality, duplicates, leaks, secrets."""
