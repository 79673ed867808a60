"""Operators that turn a raw corpus into training data for language models.

This package builds on the rest of the library, and nothing outside it depends on it.
"""
