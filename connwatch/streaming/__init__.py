"""Structured Streaming jobs: detection, status decoding, archiving and device state."""
