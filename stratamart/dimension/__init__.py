"""Merge, rebuild and query the SCD Type 2 customer dimension."""
