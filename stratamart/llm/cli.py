"""Apply one corpus operator to the documents of a data folder, and write its result as a new Parquet folder."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from stratamart.llm.corpus import read_table, text_or_empty
from stratamart.llm.credentials import redact_secrets
from stratamart.llm.decontamination import drop_leaks
from stratamart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from stratamart.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from stratamart.llm.personal_data import redact_personal_data
from stratamart.llm.quality import judge_quality
from stratamart.llm.repeats import remove_repeats
from stratamart.llm.reports import REPEAT_BYTES, SEQUENCE_TOKENS, SHARDS
from stratamart.llm.sharding import (
    assign_shards,
    build_exact_duplicate_edges,
    write_shards,
)
from stratamart.llm.tokens import count_tokens
from stratamart.llm.toxicity import THRESHOLD, drop_toxic, train_toxicity
from stratamart.session import build_session

Operator = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    docs = read_table(build_session(options.master), options.data_dir, "documents")
    options.write(options.operator(docs, options), options.output)


def _table(docs: DataFrame, options: Namespace, name: str) -> DataFrame:
    return read_table(docs.sparkSession, options.data_dir, name)


def _redact_secrets(docs: DataFrame, _: Namespace) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return redact_secrets(docs)


def _redact_personal_data(docs: DataFrame, _: Namespace) -> DataFrame:
    """Mask mail and network addresses, and card, phone and account numbers."""
    return redact_personal_data(docs)


def _drop_toxic(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that a model of the folder's labels finds toxic."""
    return drop_toxic(
        docs, train_toxicity(docs, _table(docs, options, "labels")), options.threshold
    )


def _score_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """List each document's rule statistics, and a verdict calibrated on the folder's labels."""
    return judge_quality(docs, _table(docs, options, "labels"))


def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=options.percent))


def _remove_repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """List each document's passages that occur twice in the corpus, and the bytes that are left."""
    return remove_repeats(docs, options.min_bytes)


def _drop_contaminated(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that hold an item of the folder's benchmark."""
    return drop_leaks(docs, _table(docs, options, "benchmark"))


def _count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """List each document's length in tokens."""
    return count_tokens(docs, options.vocabulary).select("doc_id", "n_tokens")


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode the documents and pack them into training sequences, one per row."""
    chunks = tokenize_and_chunk(
        docs, options.vocabulary, options.tokens, options.end_id
    )
    return assemble_sequences(pack_chunks(chunks, options.tokens))


def _shard(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deal the documents into even shards, a folder each, keeping equal texts together."""
    weight = octet_length(text_or_empty()) if options.balance == "bytes" else None
    return assign_shards(
        docs, build_exact_duplicate_edges(docs), options.shards, weight
    )


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m stratamart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, operator: Operator) -> ArgumentParser:
        doc = operator.__doc__
        subparser = subparsers.add_parser(
            name,
            help=doc,
            description=doc,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.set_defaults(operator=operator, write=_write_table)
        return subparser

    add_command("redact-secrets", _redact_secrets)
    add_command("redact-personal-data", _redact_personal_data)
    add_command("judge-quality", _score_quality)
    add_command("drop-leaks", _drop_contaminated)
    toxicity_parser = add_command("drop-toxic", _drop_toxic)
    toxicity_parser.add_argument(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="the least score that is dropped",
    )
    dedup_parser = add_command("drop-near-duplicates", _drop_near_duplicates)
    dedup_parser.add_argument(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the share of shingles that copies share",
    )
    repeats_parser = add_command("remove-repeats", _remove_repeats)
    repeats_parser.add_argument(
        "--min-bytes",
        type=int,
        default=REPEAT_BYTES,
        help="the shortest passage that is removed",
    )

    count_parser = add_command("count-tokens", _count_tokens)
    pack_parser = add_command("pack", _pack)
    for token_parser in (count_parser, pack_parser):
        token_parser.add_argument(
            "--vocabulary",
            required=True,
            help="a tokenizers .json or sentencepiece .model file",
        )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that follows each document"
    )
    pack_parser.add_argument(
        "--tokens", type=int, default=SEQUENCE_TOKENS, help="the capacity of a sequence"
    )

    shard_parser = add_command("shard", _shard)
    shard_parser.add_argument(
        "--shards", type=int, default=SHARDS, help="how many there are"
    )
    shard_parser.add_argument(
        "--balance",
        choices=["rows", "bytes"],
        default="rows",
        help="what the shards are even in",
    )
    shard_parser.set_defaults(write=write_shards)
    return parser
