"""Structured Streaming jobs and the per-device state function."""
