"""Text preprocessing for LLM training: filter, deduplicate, mask PII, mix, tokenize and search.

This package builds on Starcast's shared helpers. Nothing else in Starcast depends on it.
"""
