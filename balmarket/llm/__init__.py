"""Operators that prepare text, pages and conversations as language-model training data."""
