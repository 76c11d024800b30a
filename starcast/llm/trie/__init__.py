"""Conversation prefix trie, used to measure the savings from deduplicating shared prefixes."""
