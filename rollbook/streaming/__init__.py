"""Structured Streaming jobs for ingestion, live reporting and monitoring of the topic.

No job sets a watermark, because late messages must never be dropped.
"""
