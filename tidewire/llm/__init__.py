"""Operators that turn a web corpus into training data: filters, deduplication, tokens, packing."""
