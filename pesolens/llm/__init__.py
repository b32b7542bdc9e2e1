"""Operators for building language-model training data: text, web archives, vectors and mixtures."""
