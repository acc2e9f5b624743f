"""Temporary storage shared by all executors. Data written here survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stratamart.operators.sizes import has_small_input, limit_output_partitions
from stratamart.storage.folders import Folder

Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave the setting out."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stratamart-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a new subfolder of the shared folder that is deleted when the application exits."""
    return shared_folder(spark).child_until_exit(purpose)


def scratch_database() -> str:
    """Generate a unique name for a scratch database."""
    return f"scratch_{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, to truncate lineage and get accurate size statistics."""
    return _write_and_read_back(
        rows, scratch_folder(rows.sparkSession, purpose) / "rows"
    )


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` unless the input is small, in which case recomputing is cheaper."""
    return rows if has_small_input(rows) else materialize(rows, purpose)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like `materialize` whose output is deleted when the `with` block exits."""
    with shared_folder(spark).temporary_child(purpose) as folder:
        yield lambda rows: _write_and_read_back(rows, folder / uuid4().hex)


def with_partition_limit(stage: Stage) -> Stage:
    """Wrap `stage` to apply `limit_output_partitions` before writing. Intended for shuffle output."""
    return lambda rows: stage(limit_output_partitions(rows))


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    folder.write(rows)
    return folder.read(rows.schema.toNullable())
