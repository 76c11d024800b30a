"""Corpus auditing: measure how each source's vocabulary diverges from that of the others."""
