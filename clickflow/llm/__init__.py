"""Operators that prepare text and embeddings for training language models, and their queries."""
