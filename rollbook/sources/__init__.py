"""Data sources and sinks: topics, stores, table directories and scratch storage."""
