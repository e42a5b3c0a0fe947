"""Readers of paper dumps, damaged JSON and resharded copies."""
