"""Thresholds, models and activity patterns learned from stored readings, labelled windows and wearer annotations."""
