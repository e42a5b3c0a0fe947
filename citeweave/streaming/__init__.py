"""Structured Streaming jobs over arriving dump files and paper records."""
