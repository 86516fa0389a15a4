"""Operators that prepare text corpora for language-model training: filters, deduplication, formatting, packing."""
