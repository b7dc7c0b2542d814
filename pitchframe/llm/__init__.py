"""Operators that prepare a text corpus and its vectors for model training."""
