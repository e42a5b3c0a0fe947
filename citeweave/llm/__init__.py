"""Operators that prepare text, vectors and web pages for language-model training.

Nothing else in the library imports this subpackage. Every operator takes
DataFrames and returns one; ``jobs`` applies them to the tables of a folder.
"""
