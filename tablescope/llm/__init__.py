"""Preparing text corpora for language-model training: archives, scoring, search, deduplication, tokens."""
