"""Queries on posted envelopes and the records derived from them."""
