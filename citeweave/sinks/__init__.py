"""Distributed writers for viewer files and their read-back helpers."""
