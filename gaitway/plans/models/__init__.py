"""Queries that fit thresholds, classifiers and activity pattern models."""
