"""Preparing text corpora for language models: language, duplicates, personal data, mixing, tokens."""
