"""Structured Streaming jobs over the landing log of trip files."""
