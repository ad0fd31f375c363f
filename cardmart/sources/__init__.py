"""Readers for the bank's CSV, JSON and Parquet files, and the tables that jobs write."""
