"""Hashing, age limits, retention, anonymization and data subject requests."""
