"""Lazy DataFrame operators: cleaning, enrichment, rollups and reports."""
