"""Operators that turn raw text corpora into training data.

Every operator takes and returns DataFrames; ``queries`` applies each one to
the text tables of a folder.
"""
