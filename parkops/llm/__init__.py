"""Operators that prepare text corpora, vectors and conversations for language-model training."""
