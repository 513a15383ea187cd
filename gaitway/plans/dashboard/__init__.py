"""Queries that feed the dashboard."""
