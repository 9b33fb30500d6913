"""Readers and writers for raw CSV exports, CSV interchange files and Parquet tables."""
