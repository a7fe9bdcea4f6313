"""Readers and writers: Parquet table folders, CSV files and raw export text."""
