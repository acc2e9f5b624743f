"""Warehouse table definitions, storage locations and catalog management."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import overload

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratamart import schemas
from stratamart.operators.frames import run_in_parallel
from stratamart.schemas import AUDIT, schema
from stratamart.storage.databases import Database
from stratamart.storage.folders import Folder
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.scratch import scratch_database, scratch_folder
from stratamart.storage.snapshots import SnapshotTable


@dataclass(frozen=True)
class Partitioned:
    """Spec for a table loaded by partition overwrite. The partition column must be last in the schema."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class Snapshotted:
    """Spec for a table loaded by merge. See `SnapshotTable` for `parted_by`."""

    name: str
    schema: StructType
    parted_by: str | None = None


CUSTOMER = Partitioned("customer", schema(schemas.CUSTOMER, AUDIT))
ORDERS = Partitioned("orders", schema(schemas.ORDER, AUDIT))
# Closed versions make up most of a mature dimension, so they are stored separately and only rewritten by replays.
DIM_CUSTOMER = Snapshotted(
    "dim_customer", schemas.DIM_CUSTOMER, parted_by="if(is_current, 'open', 'closed')"
)
FCT_ORDERS = Partitioned("fct_orders", schemas.FCT_ORDERS)
SALES_MART = Partitioned("sales_mart", schema(schemas.SALES, AUDIT))

LAYER_TABLES = (CUSTOMER, ORDERS, DIM_CUSTOMER, FCT_ORDERS, SALES_MART)


class Warehouse:
    """Manages the tables under `storage_path`. If `database` is set, they are registered in the catalog and the mart
    is exposed to analysts as a view in `business_database`, which defaults to `<database>_business`.

    All state is stored in files, so the catalog can be rebuilt after it is dropped or lost with its session.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage_path: str,
        database: str | None = None,
        business_database: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, storage_path).absolute()
        self.database = database
        self._business_database = business_database
        self._tables: dict[str, PartitionedTable | SnapshotTable] = {}
        self._opening = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse that is deleted on application exit. `in_catalog` gives it unique databases."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            scratch_database() if in_catalog else None,
        )

    @property
    def view_name(self) -> str:
        return self._business().qualified(SALES_MART.name)

    @overload
    def table(self, spec: Partitioned) -> PartitionedTable: ...

    @overload
    def table(self, spec: Snapshotted) -> SnapshotTable: ...

    def table(
        self, spec: Partitioned | Snapshotted
    ) -> PartitionedTable | SnapshotTable:
        """Open a table, creating it and the database if they are missing."""
        with self._opening:
            if spec.name not in self._tables:
                self._tables[spec.name] = self._open(spec)
            return self._tables[spec.name]

    def has(self, spec: Partitioned | Snapshotted) -> bool:
        """Return whether the table exists in storage."""
        return (self.root / spec.name).exists()

    def create(self) -> None:
        """Create any missing databases and bronze, silver and gold tables, then create the view."""
        for spec in LAYER_TABLES:
            self.table(spec)
        self.create_view()

    def create_view(self) -> DataFrame:
        """Create or replace the view of the mart's latest run, and return it.

        Filtering with a scalar subquery instead of IN lets Spark prune the outer scan to a single partition.
        """
        mart_name = self.table(SALES_MART).name
        self._business().create()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view_name} AS "
            f"SELECT state_id, deliver_date AS delivery_date, num_orders FROM {mart_name} "
            f"WHERE run_id = (SELECT max(run_id) FROM {mart_name})"
        )
        return self.spark.table(self.view_name)

    def adopt(self, table_data: Mapping[Partitioned | Snapshotted, DataFrame]) -> None:
        """Load data into tables as is, without validation, to migrate from an existing warehouse."""
        run_in_parallel(
            self.spark,
            [partial(self.table(spec).write, df) for spec, df in table_data.items()],
        )

    def drop(self) -> None:
        """Drop the view, tables and databases from the catalog, keeping the data files.

        Tables and databases not created by the warehouse are preserved, as is any database containing such a table.
        """
        self.spark.sql(f"DROP VIEW IF EXISTS {self.view_name}")
        self._tables.clear()
        self._business().drop()
        self._main().drop()

    def _main(self) -> Database:
        if not self.database:
            raise ValueError(
                f"The warehouse in {self.root.path} was opened without a database"
            )
        return Database(self.root, self.database)

    def _business(self) -> Database:
        return Database(
            self.root, self._business_database or f"{self._main().name}_business"
        )

    def _open(
        self, spec: Partitioned | Snapshotted
    ) -> PartitionedTable | SnapshotTable:
        is_partitioned = isinstance(spec, Partitioned)
        table_factory = (
            PartitionedTable
            if is_partitioned
            else partial(SnapshotTable, parted_by=spec.parted_by)
        )
        location = self.root / spec.name
        if not self.database:
            return table_factory(location, spec.schema)
        database = self._main()
        database.create()
        database.refuse_foreign(spec.name)
        table = table_factory(location, spec.schema, database.qualified(spec.name))
        table.register()
        return table
