"""Ingestion of JSON order messages from the shop's app."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit, when

from stratamart.functions.json_members import (
    as_text,
    as_type,
    json_type,
    get_member,
    with_json_members,
    deduplicate_members,
)
from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import repartition_for_parallelism
from stratamart.schemas import AUDIT, LONG, ORDER, ORDER_MESSAGE, TEXT, TIME, schema
from stratamart.sources.extracts import read_input, make_run_id
from stratamart.storage.partitioned import stage_split_writes
from stratamart.storage.warehouse import Partitioned, Warehouse

OK = "ok"

TYPED_ORDERS = Partitioned(
    "app_orders", schema(schema(message_id=LONG, received_at=TIME), ORDER, AUDIT)
)
QUARANTINED_MESSAGES = Partitioned(
    "quarantined_messages", schema(ORDER_MESSAGE, schema(status=TEXT), AUDIT)
)


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse each message into a `status` and the six order columns, which are null unless the status is 'ok'.

    The status is 'malformed' unless the payload is exactly one JSON object, and 'bad_type' if an order member doesn't
    match its declared type. Missing and null members become nulls; undeclared members are ignored.
    """
    raw_columns = {name: f"sent_{name}" for name in ORDER.names}
    has_bad_type = reduce(
        or_, (isnotnull(raw_columns[name]) & isnull(name) for name in ORDER.names)
    )
    return (
        with_json_members(messages, "payload", "members")
        .withColumns(
            {raw_columns[name]: get_member("members", name) for name in ORDER.names}
        )
        .withColumns(
            {
                field.name: as_type(col(raw_columns[field.name]), field.dataType)
                for field in ORDER
            }
        )
        .withColumn(
            "status",
            when(isnull("members"), "malformed")
            .when(has_bad_type, "bad_type")
            .otherwise(OK),
        )
        .withColumns(
            {name: when(col("status") == OK, col(name)) for name in ORDER.names}
        )
        .drop("members", *raw_columns.values())
    )


def load_messages(warehouse: Warehouse, messages: DataFrame, run_id: str) -> None:
    """Publish valid messages as typed orders and quarantine the rest with their payload and status, under `run_id`."""
    is_rejected = col("status") != OK
    parsed_df = parse_orders(messages).withColumns(
        {
            "payload": when(is_rejected, col("payload")),
            "etl_inserted": timestamp_literal(utc_now()),
            "run_id": lit(run_id),
        }
    )
    for staged in stage_split_writes(
        parsed_df,
        is_rejected,
        warehouse.table(TYPED_ORDERS),
        warehouse.table(QUARANTINED_MESSAGES),
    ):
        staged.table.publish(staged, [run_id])


def member_census(messages: DataFrame) -> DataFrame:
    """Profile the top-level members of well-formed messages by name and JSON type.

    Returns the message count, the first and last received times, and whether the member is in the order schema.
    """
    return (
        with_json_members(messages, "payload", "members")
        .select("received_at", explode(deduplicate_members("members")))
        .groupBy(
            as_text(col("key")).alias("member_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn("is_declared", col("member_name").isin(ORDER.names))
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_input(spark, data_dir, "order_messages"), "message_id"
    )


def order_messages_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages that match the order schema and quarantine the rest, so invalid payloads don't fail the job.

    Returns every message with its status, and the order columns of those that were loaded.
    """
    warehouse = Warehouse.scratch(spark)
    load_messages(warehouse, _read_messages(spark, data_dir), make_run_id())
    loaded_df = warehouse.table(TYPED_ORDERS).read().withColumn("status", lit(OK))
    quarantined_df = warehouse.table(QUARANTINED_MESSAGES).read()
    return union_all([loaded_df, quarantined_df]).select(
        "message_id", "status", *ORDER.names
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON members and types observed in order messages to detect schema drift."""
    return member_census(_read_messages(spark, data_dir))
