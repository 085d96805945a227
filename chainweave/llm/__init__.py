"""Operators for preparing language-model training data: deduplication,
filtering, extraction, mixing, tokenising and nearest-neighbour search."""
