"""Incremental jobs over arriving usage logs and payments."""
