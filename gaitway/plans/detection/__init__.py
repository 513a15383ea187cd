"""Batch and streaming activity detection queries."""
