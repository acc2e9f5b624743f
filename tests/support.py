"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stratamart.operators.skew import MIN_HOT_ROWS_SETTING
from stratamart.queries import Query
from stratamart.sources.extracts import INPUTS
from stratamart.storage.folders import Folder

Record = dict[str, Any]

# Disable auto-broadcast and lower the hot-key threshold so small tables exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "5",
}


def runs(
    *queries: Query, on: Sequence[str] = ("sample", "messy", "empty")
) -> pytest.MarkDecorator:
    """Parametrize a test by query and dataset. `result` holds the output rows and `data_dir` the input directory."""
    cases = [
        pytest.param(query, dataset, id=f"{query.__name__}-{dataset}")
        for query in queries
        for dataset in on
    ]
    return pytest.mark.parametrize(("query", "inputs"), cases)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_inputs(folder: Path, tables: Mapping[str, list[Record]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in INPUTS.items():
        table = pyarrow.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def data_files(folder: Folder) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet file under a local folder."""
    files = {
        (file, file.stat().st_mtime_ns)
        for file in Path(folder.path.removeprefix("file:")).rglob("*.parquet")
    }
    assert files
    return files


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written by its plan."""

    def count_records_written(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir: str, statement: str) -> pyarrow.Table:
    """Run a SQL statement in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows: Iterable[Record]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalize(value: Any) -> Any:
        return float(f"{round(value, 12):.9g}") if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize(row[name])) for name in sorted(row)) for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: DataFrame | Iterable[Record]
) -> None:
    actual_counts, expected_counts = (
        to_multiset(collect_records(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def assert_matches_sql(actual: pyarrow.Table, data_dir: str, statement: str) -> None:
    """Assert that `actual` matches the SQL result in column names, column order, types and rows."""
    expected = run_sql(data_dir, statement)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
