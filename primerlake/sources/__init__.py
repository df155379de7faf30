"""Readers and writers for source tables, the lake, and the SQL catalog."""
