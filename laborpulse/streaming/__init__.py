"""Structured Streaming jobs over survey deliveries."""
