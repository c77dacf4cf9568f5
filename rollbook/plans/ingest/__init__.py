"""Ingestion jobs: response publishing, message parsing, backfills, upserts and exports."""
