"""Structured Streaming ingestion of usage loads and the month tables kept up to date from it."""
