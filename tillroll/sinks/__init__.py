"""Sinks: a Parquet warehouse with verified replaces, upserts and partition overwrites."""
