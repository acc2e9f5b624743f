"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from stratamart.llm.corpus import is_held_out, read_table
from stratamart.llm.decontamination import drop_leaks
from stratamart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from stratamart.llm.packing import tokenize_and_chunk, pack_chunks
from stratamart.llm.personal_data import redact_personal_data
from stratamart.llm.reports import END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from stratamart.llm.stages import run_stages
from stratamart.llm.tokens import resolve_tokenizer_path
from stratamart.llm.toxicity import drop_toxic, train_toxicity
from stratamart.session import build_session
from stratamart.storage.scratch import materialize, staging


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop the documents it flags. Null and empty texts score as clean."""
    return drop_toxic(
        docs,
        train_toxicity(
            docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
        ),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` for modified texts. No rows are dropped."""
    redacted = redact_personal_data(docs.select("text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(is_changed, text_length).otherwise(col("row.n_chars"))
        )
    return redacted.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token `ids`, checksum and position.

    A null text produces only the end token.
    """
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark, "corpus") as materialize_stage:
        for _, transform in cleaning_stages:
            docs = materialize_stage(transform(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "sequences")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, saving each stage's output and printing its row count. Rerun to resume after a crash."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; a new one for new input",
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    options = parser.parse_args(arguments)
    for name, df in run_stages(
        build_session(options.master), STAGES, options.data_dir, options.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
