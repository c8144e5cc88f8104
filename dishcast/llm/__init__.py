"""Operators that clean, compare, label and encode text and vectors for training data."""
