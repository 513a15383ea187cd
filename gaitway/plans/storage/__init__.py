"""Queries that load, merge and rewrite the stored tables."""
