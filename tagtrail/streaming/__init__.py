"""Structured Streaming jobs: notifications, live telemetry and late-data refresh."""
