"""Structured Streaming jobs whose output does not depend on arrival order, batching or restarts."""
