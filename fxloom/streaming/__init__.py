"""Structured Streaming jobs: the load job and the publishing job."""
