"""Preparation of text for language-model training: deduplication, filters, mixing, packing and token files."""
