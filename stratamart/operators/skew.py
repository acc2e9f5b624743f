"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It doesn't when one side
was just aggregated by the join key, which is how most lookup tables in this project are built.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from stratamart.functions.arrays import long_array
from stratamart.functions.quoting import quote_identifier
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import fits_broadcast, has_small_input

# Maps the hash of each hot key (a key with too many rows for one task) to its number of salt buckets.
HotKeys = Mapping[int, int]

MIN_HOT_ROWS_SETTING = "spark.stratamart.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# Expected row count of the smallest hot key in the sample used to estimate key frequencies.
_SAMPLED_PER_HOT_KEY = 100
# Each salt bucket is a fraction of a partition, so a few buckets hashing to the same task won't overload it.
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 4096
# About the square root of the number of tasks that read a very large table.
_MERGE_GROUPS = 512


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return the 64-bit hash used to identify hot keys with any columns and types."""
    return xxhash64(*keys)


def lookup_by_hot_key(
    keys: Sequence[Column | str], hashes: Collection[int], values: Column
) -> Column:
    """Return the element of the constant array `values` at the index of the row's key hash in `hashes`, or null."""
    # Map lookups are linear scans, so check a hash set first and do the lookup only for hot keys.
    value = try_element_at(map_from_arrays(long_array(hashes), values), key_hash(keys))
    return when(key_hash(keys).isin(*hashes), value)


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that, unlike a random one, is stable across task retries.

    Exact duplicates get different salts only if they come from different partitions.
    """
    return F.hash(spark_partition_id(), *rows.columns)


def merge_group() -> Column:
    """Return an extra key for two-stage aggregation, so that no task receives a row or sketch from every other task."""
    return spark_partition_id() % _MERGE_GROUPS


def sizing_sample(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a sample for estimating key frequencies and the minimum sampled count for a key to be hot."""
    min_rows = int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    if min_rows <= _SAMPLED_PER_HOT_KEY:
        return rows, min_rows
    return rows.sample(_SAMPLED_PER_HOT_KEY / min_rows, seed=0), _SAMPLED_PER_HOT_KEY


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. There are always fewer such keys than partitions.

    The counts are estimates. They affect only partitioning, never the result.
    """
    return _estimate_hot_keys(rows, [keys])


def find_hot_keys_per_column(rows: DataFrame, *columns: str) -> HotKeys:
    """Find each column's hot keys in a single pass. The result can be reused as `hot` across joins."""
    return _estimate_hot_keys(rows, [[column] for column in columns])


def _estimate_hot_keys(rows: DataFrame, key_lists: Sequence[Sequence[str]]) -> HotKeys:
    if has_small_input(rows):
        return {}
    sample, min_count = sizing_sample(
        rows.select(*(key for keys in key_lists for key in keys))
    )
    hashes = sample.select(explode(array(*map(key_hash, key_lists))).alias("key"))
    # The rollup adds the total sample count under a null key.
    key_counts = hashes.rollup("key").count().filter(col("count") >= min_count)
    num_partitions = len(key_lists) * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_counts = dict(key_counts.orderBy(desc("count")).take(num_partitions + 1))
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    return {
        key: min(
            _MAX_SALT_BUCKETS,
            math.ceil(_SALT_BUCKETS_PER_PARTITION * count / avg_partition_rows),
        )
        for key, count in top_counts.items()
        if count > avg_partition_rows
    }


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `table` on the shared join keys and `condition`, handling skew in `rows`.

    `how` is 'left', 'inner', 'semi' or 'anti', and the result matches a regular join. Small tables are left for Spark
    to broadcast. Otherwise, each hot key (including null) is salted and the table's few rows for that key are
    replicated to every salt bucket. If `rows` is expensive to compute, pass the raw input as `skewed_like` to detect
    hot keys there. To skip detection, pass the hot values of the last join key as `hot`.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys_only = how in ("semi", "anti") and condition is None
    if keys_only:
        table = table.select(*keys)
    if fits_broadcast(table):
        return _join(rows, table, keys, how, condition)
    if keys_only:
        table = table.distinct()
    salted_keys = keys if hot is None else keys[-1:]
    hot = (
        find_hot_keys(rows if skewed_like is None else skewed_like, keys)
        if hot is None
        else hot
    )
    if not hot:
        return _join(rows, table, keys, how, condition)
    salted, replicated = _salt_and_replicate(rows, table, salted_keys, hot, "_salt")
    return _join(salted, replicated, [*keys, "_salt"], how, condition).drop("_salt")


def lookup_skewed_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    condition: Column | None = None,
    likeliest: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
    hot: HotKeys | None = None,
    hot_in_table: HotKeys | None = None,
) -> DataFrame:
    """Run a left `lookup` against a table that may itself be skewed, salting the table's hot keys as well.

    With a `condition`, pass `likeliest`: one table row per key that satisfies it whenever any row for that key does.
    """
    join = partial(lookup, condition=condition, hot=hot)
    if hot_in_table is None:
        hot_in_table = (
            {} if fits_broadcast(table) else find_hot_keys_per_column(table, keys[-1])
        )
    if not hot_in_table:
        return join(rows, table, keys, skewed_like=skewed_like)
    salted, replicated = _salt_and_replicate(
        table, rows, keys[-1:], hot_in_table, "_part"
    )
    matched = join(replicated, salted, ["_part", *keys], "inner").drop("_part")
    anti_join_table = table if likeliest is None else likeliest
    return union_all(
        [matched, join(rows, anti_join_table, keys, "anti", skewed_like=skewed_like)]
    )


def _salt_and_replicate(
    large: DataFrame, other: DataFrame, keys: Sequence[str], hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col`, assigning each row of `large` to one of its key's buckets and replicating `other` to all."""
    # Cast to a common type, since equal keys of different types would hash differently.
    cast_keys = [col(key).try_cast(large.schema[key].dataType) for key in keys]
    num_buckets = coalesce(
        lookup_by_hot_key(cast_keys, hot, long_array(hot.values())), lit(1)
    )
    salted = large.withColumn(
        salt_col, when(num_buckets > 1, pmod(row_salt(large), num_buckets)).otherwise(0)
    )
    return salted, other.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Equi-join on `keys`, returning the columns of `rows` in order, followed by the table's non-key columns."""
    keys_match = expr(
        " AND ".join(
            f"{quote_identifier('_rows', key)} = {quote_identifier('_table', key)}"
            for key in keys
        )
    )
    joined = rows.alias("_rows").join(
        table.alias("_table"),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    if how in ("semi", "anti"):
        return joined
    return joined.drop(*(col(quote_identifier("_table", key)) for key in keys))
