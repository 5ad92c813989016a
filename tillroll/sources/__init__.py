"""Readers for raw landed data: Parquet landing tables and headed CSV files."""
