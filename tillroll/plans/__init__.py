"""Queries over a folder of raw landing tables: each takes (spark, data_dir)."""
