"""Input sources: Parquet extracts, landing folders and a synthetic data generator."""
