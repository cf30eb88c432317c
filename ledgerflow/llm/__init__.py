"""Operators that prepare and search corpora for training language models."""
