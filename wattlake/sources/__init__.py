"""Readers for raw report tables and archives, and the table sinks."""
