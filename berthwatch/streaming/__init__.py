"""Structured Streaming jobs: staging, hourly counts and visit pairing."""
