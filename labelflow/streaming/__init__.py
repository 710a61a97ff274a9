"""Structured Streaming jobs over arriving test comments."""
