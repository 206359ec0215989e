"""Restartable Structured Streaming jobs that score a transaction feed as it arrives."""
