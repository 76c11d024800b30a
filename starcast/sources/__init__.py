"""Readers and writers for Parquet tables, CSV files and crash-safe stores."""
