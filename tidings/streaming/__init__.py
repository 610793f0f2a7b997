"""Structured Streaming jobs: keyed loads, trend changelogs, the whole stream job."""
