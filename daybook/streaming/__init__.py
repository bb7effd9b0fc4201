"""Structured Streaming jobs over a landing folder of ledger and rate files."""
