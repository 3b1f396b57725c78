"""Structured Streaming jobs for rating and catalogue deliveries."""
