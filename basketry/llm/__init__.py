"""Operators over text and vectors for preparing language-model training data."""
