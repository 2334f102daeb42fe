"""Operators that prepare text corpora for language models: cleaning, deduplication, search, packing, archives."""
