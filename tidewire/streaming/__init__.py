"""Structured Streaming jobs over the headline topic."""
