"""Readers and writers for source CSV files, Parquet tables and shared scratch storage."""
