"""Structured Streaming jobs over the position and telemetry topics."""
