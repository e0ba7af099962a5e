"""Preparing text corpora for language models: filtering, deduplication, scoring, search and encoding."""
