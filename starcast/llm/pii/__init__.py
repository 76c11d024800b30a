"""Detect PII in text and replace it with realistic surrogates derived from a key."""
