"""Run pipeline stages with checkpoints in persistent storage, so that a failed run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stratamart.llm.corpus import read_table
from stratamart.storage.folders import Folder

logger = logging.getLogger(__name__)

# Takes the session, the documents output by the previous stage, and the data directory.
CorpusStage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, CorpusStage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages on the `documents` table, checkpoint each result under `output_dir`, and return them by name.

    Each result is committed by renaming it to its final directory, such as `1-toxicity`. Stages whose directory exists
    are skipped, so use a new `output_dir` when the input or settings change. Raises `FileExistsError` if a checkpoint
    exists but an upstream one is missing.
    """
    output = Folder(spark, output_dir)
    folders = [
        output / f"{number}-{name}" for number, (name, _) in enumerate(stages, 1)
    ]
    finished = [folder.exists() for folder in folders]
    if finished != sorted(finished, reverse=True):
        raise FileExistsError(
            f"Later results exist, but not {folders[finished.index(False)].path}"
        )

    docs = read_table(spark, data_dir, "documents")
    results = {}
    for (name, stage), folder, is_finished in zip(stages, folders, finished):
        if is_finished:
            logger.info("Taking over %s from an earlier run", folder.path)
        else:
            with output.temporary_child("_draft") as temp_folder:
                (temp_folder / name).write(stage(spark, docs, data_dir))
                (temp_folder / name).move_to(folder)
        docs = results[name] = spark.read.parquet(folder.path)
    return results
