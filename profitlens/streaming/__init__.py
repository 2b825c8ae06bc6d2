"""Structured Streaming jobs over arriving order lines and landed CSV files."""
