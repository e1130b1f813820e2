"""Structured Streaming jobs over arriving transactions and customer edits."""
