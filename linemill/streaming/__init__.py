"""Structured Streaming jobs with checkpointed progress and exactly-once outputs."""
