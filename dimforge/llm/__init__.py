"""Filters, deduplication, extraction, search and packing for language-model training data."""
