"""Readers and writers for input tables, CSV deliveries, extracts and stored results."""
