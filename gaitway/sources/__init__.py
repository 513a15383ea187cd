"""Data sources and sinks: tables, topics, working directories and the external warehouse."""
