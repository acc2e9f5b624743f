"""DataFrame upserts with the semantics of MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED INSERT *."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct

from stratamart.operators.skew import HotKeys, lookup


class MergeConflict(Exception):
    """Multiple source rows match one target row, so the merge result would be nondeterministic."""


def repeated_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys in `source`, ignoring keys that contain a null."""
    return (
        source.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def refuse_conflicts(
    target: DataFrame, duplicates: DataFrame, hot: HotKeys | None = None
) -> None:
    """Raise `MergeConflict` if the target contains any of the source's `repeated_keys`. Allow other duplicates."""
    conflict = lookup(
        target.select(*duplicates.columns),
        duplicates,
        duplicates.columns,
        "semi",
        hot=hot,
    ).first()
    if conflict is not None:
        raise MergeConflict(
            f"Several source rows match the target row with {conflict.asDict()}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    action_col: str | None = None,
    *,
    has_repeats: bool = False,
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the target with matched rows updated from the source and unmatched source rows inserted.

    Keys containing a null never match. Source columns missing from the target are dropped. `action_col`, if
    given, is set to 'updated', 'inserted' or 'kept'.

    The source is read more than once and must have no merge conflicts. Set `has_repeats` if it has non-conflicting
    duplicate keys, which are then deduplicated for the update join only. If the target is expensive to compute, pass a
    materialized table with the same keys as `keys_like`. `hot` holds the hot keys of both sides, if known.
    """
    value_cols = [name for name in target.columns if name not in (*keys, action_col)]
    keys_not_null = reduce(and_, map(isnotnull, keys))
    incoming = source.select(*keys, struct(*value_cols).alias("_row"))
    # Both joins use the same DataFrame, so Spark can reuse the shuffle.
    keyed_source = incoming.filter(keys_not_null)
    target_keys = (target if keys_like is None else keys_like).select(*keys)

    updates = keyed_source.dropDuplicates(list(keys)) if has_repeats else keyed_source
    existing = lookup(target, updates, keys, skewed_like=target_keys, hot=hot).select(
        *keys,
        coalesce("_row", struct(*value_cols)).alias("_row"),
        expr("if(_row IS NULL, 'kept', 'updated') AS _action"),
    )
    inserts = lookup(keyed_source, target_keys, keys, "anti", hot=hot).union(
        incoming.filter(~keys_not_null)
    )
    action_exprs = [col("_action").alias(action_col)] if action_col else []
    return existing.union(inserts.withColumn("_action", lit("inserted"))).select(
        *keys, "_row.*", *action_exprs
    )
