"""Readers and parsers for landed market data."""
