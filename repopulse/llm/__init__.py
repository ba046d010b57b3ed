"""Operators that prepare text for training language models, as jobs over whole tables."""
