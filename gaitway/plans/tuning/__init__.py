"""Queries for tuning thresholds, window settings and the watermark delay."""
