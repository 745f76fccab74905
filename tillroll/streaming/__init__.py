"""Structured Streaming jobs over the daily feed of invoice-line deliveries."""
