"""Data-quality queries for uploads, logs, sensors and device clocks."""
