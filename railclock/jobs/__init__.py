"""Batch jobs that ingest delivered files and write or update stored tables."""
