"""Operators that turn a raw corpus into training data for language models.

``queries`` applies each operator to its input table with production settings. Nothing else in the
library depends on this package.
"""
