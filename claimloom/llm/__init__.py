"""Operators that turn raw documents, web pages and embeddings into training data for language models.

Nothing else in the library depends on this package.
"""
