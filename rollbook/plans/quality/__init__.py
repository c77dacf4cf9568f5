"""Data quality checks on the feed and the data stores, and related maintenance jobs."""
