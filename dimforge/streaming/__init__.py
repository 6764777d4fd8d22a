"""Structured Streaming jobs over landed documents, carrier events and the JSON feed."""
