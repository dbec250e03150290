"""Operators that clean, filter, deduplicate and pack text for training language models."""
