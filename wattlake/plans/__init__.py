"""End-to-end jobs over a folder of market tables."""
