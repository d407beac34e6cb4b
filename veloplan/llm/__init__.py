"""Operators that prepare text corpora, conversations and vectors for model training."""
