"""Operators that prepare web documents, conversations and embeddings as language-model training data."""
