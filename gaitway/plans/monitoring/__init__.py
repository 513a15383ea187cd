"""Streaming queries that maintain live tables and emit events."""
