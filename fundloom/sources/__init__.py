"""Readers and writers for Parquet tables, CSV files, the warehouse and keyed tables."""
