"""Synthetic extracts of any size, for warehouse demos and load tests.

Random values are derived by hashing the row number and run id. Rows can therefore be generated in parallel and are
deterministic across reads, which pre-publish validation relies on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    initcap,
    lit,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from stratamart.functions.times import timestamp_literal
from stratamart.sources.extracts import make_run_id

# Postal abbreviations for the US states, the District of Columbia, the territories and the freely associated states.
STATE_CODES = """
    AK AL AR AS AZ CA CO CT DC DE FL FM GA GU HI IA ID IL IN KS KY LA MA MD ME MH MI MN MO MP
    MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR PW RI SC SD TN TX UT VA VI VT WA WI WV WY
""".split()

# Product names used in synthetic orders.
ITEM_NAMES = ["chair", "car", "toy"]

_SYLLABLES = "al be cor da el fi gan ha is jo ka lu mi no or pe ri sa tu vi".split()


def generate_customers(
    spark: SparkSession, started_at: datetime, count: int = 1_000
) -> DataFrame:
    """Generate a run's customer extract, with ids starting at 0 and all timestamps set to `started_at`."""
    run_id = make_run_id(started_at)
    run_timestamp = timestamp_literal(started_at)
    return spark.range(count).select(
        "id",
        _random_name(f"{run_id} first", syllables=2).alias("first_name"),
        _random_name(f"{run_id} last", syllables=3).alias("last_name"),
        _random_choice(STATE_CODES, f"{run_id} state").alias("state_id"),
        run_timestamp.alias("datetime_created"),
        run_timestamp.alias("datetime_updated"),
        lit(run_id).alias("run_id"),
    )


def generate_orders(
    spark: SparkSession,
    started_at: datetime,
    count: int = 10_000,
    customers: int = 1_000,
) -> DataFrame:
    """Generate a run's order extract, with customer ids in [0, `customers`) and all timestamps set to `started_at`."""
    run_id = make_run_id(started_at)
    run_timestamp = timestamp_literal(started_at)
    return spark.range(count).select(
        _random_uuid(f"{run_id} order").alias("order_id"),
        _random_int(customers, f"{run_id} customer").alias("customer_id"),
        _random_uuid(f"{run_id} item").alias("item_id"),
        _random_choice(ITEM_NAMES, f"{run_id} name").alias("item_name"),
        run_timestamp.alias("delivered_on"),
        run_timestamp.alias("datetime_order_placed"),
        lit(run_id).alias("run_id"),
    )


def _random_int(upper_bound: int, seed: str) -> Column:
    return pmod(xxhash64("id", lit(seed)), lit(upper_bound))


def _random_choice(values: Sequence[str], seed: str) -> Column:
    return get(lit(list(values)), _random_int(len(values), seed).cast("int"))


def _random_name(seed: str, syllables: int) -> Column:
    return initcap(
        concat(*(_random_choice(_SYLLABLES, f"{seed} {i}") for i in range(syllables)))
    )


def _random_uuid(seed: str) -> Column:
    digest = md5(concat_ws(" ", lit(seed), col("id").cast("string")))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
