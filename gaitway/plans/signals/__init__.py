"""Queries that process the raw signal."""
