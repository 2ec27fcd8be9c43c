"""Streaming jobs that keep tables up to date from live hits, regardless of batch boundaries and restarts."""
