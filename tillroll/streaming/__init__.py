"""Structured Streaming jobs over landed transaction lines."""
