"""Operators for building training corpora from a table of documents."""
