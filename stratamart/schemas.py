"""Schema definitions for the input and warehouse tables.

All columns are nullable; null checks are left to the data quality rules. Timestamps are timezone-naive and in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMER = schema(
    id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    state_id=TEXT,
    datetime_created=TIME,
    datetime_updated=TIME,
)
ORDER = schema(
    order_id=TEXT,
    customer_id=LONG,
    item_id=TEXT,
    item_name=TEXT,
    delivered_on=TIME,
    datetime_order_placed=TIME,
)
CUSTOMER_FEED = schema(CUSTOMER, run_id=TEXT)
ORDER_FEED = schema(ORDER, run_id=TEXT)
ORDER_MESSAGE = schema(message_id=LONG, received_at=TIME, payload=TEXT)

# Audit columns: when a row was published, and by which run.
AUDIT = schema(etl_inserted=TIME, run_id=TEXT)

DIM_CUSTOMER = schema(
    id=LONG,
    customer_sur_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    state_id=TEXT,
    datetime_created=TIME,
    datetime_updated=TIME,
    is_current=BOOLEAN,
    valid_from=TIME,
    valid_to=TIME,
    run_id=TEXT,
)
FCT_ORDERS = schema(ORDER, schema(customer_sur_id=TEXT), AUDIT)
SALES = schema(deliver_date=DATE, state_id=TEXT, num_orders=LONG)
