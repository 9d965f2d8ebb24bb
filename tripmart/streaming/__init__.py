"""Structured Streaming landing and daily flows."""
