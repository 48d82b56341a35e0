"""Structured Streaming jobs: trip preparation, running borough summary,
event-time hourly pickups, and exactly-once request scoring."""
