"""Structured Streaming jobs that incrementally update a store's tables from files arriving in an inbox."""
