"""Structured Streaming jobs over the topic: speed layer, lake, state, alerts."""
