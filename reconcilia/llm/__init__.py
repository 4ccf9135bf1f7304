"""Operators for preparing language-model training text: filtering, deduplication,
scoring, mixing, tokenising, archiving and sharding of document tables."""
