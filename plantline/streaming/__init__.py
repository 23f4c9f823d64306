"""Structured Streaming jobs over broker messages, built from the batch operators."""
