"""Surrogate key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, md5


def build_surrogate_key(customer_id_col: str, updated_at: Column | str) -> Column:
    """Return the surrogate key for a customer version, or null if the ID or timestamp is null.

    The key is deterministic across runs: the MD5 of the ID concatenated with the timestamp, without trailing zeros
    in the fractional seconds. For example, customer 7 is hashed as `72024-02-01 06:30:00.25`.
    """
    timestamp = col(updated_at) if isinstance(updated_at, str) else updated_at
    return md5(concat(col(customer_id_col).cast("string"), timestamp.cast("string")))
