"""Parquet table storage and publishing, and the warehouse that registers the tables in the catalog."""
