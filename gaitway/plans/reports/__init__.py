"""Session-level, daily and fleet-wide reporting queries."""
