"""Structured Streaming versions of the reports, upserts and CSV ingestion."""
