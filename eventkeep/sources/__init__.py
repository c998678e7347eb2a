"""Readers and writers for datasets, tables, topics, databases, exports and raw files."""
