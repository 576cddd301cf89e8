"""Structured Streaming jobs over topics, work queues and the event feed."""
