"""A PySpark sales warehouse with a medallion architecture.

Each run loads customer and order extracts through raw tables (bronze), an SCD Type 2 customer dimension
and an order fact table (silver), and order counts by delivery date and state (gold). Every layer is validated
before it is published.
"""

__version__ = "0.1.0"
