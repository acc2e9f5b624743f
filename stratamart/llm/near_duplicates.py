"""Near-duplicate clustering by MinHash LSH with tensored banding (Andoni and Indyk, 2006) and exact Jaccard checks.

Each document gets m half keys of two minhashes each, and every pair of half keys forms an LSH key. So 2m minhashes fill
m(m-1)/2 hash tables, for which standard banding would need 2m(m-1).

Buckets are never expanded into all pairs. Members are compared with a single pivot member, which resolves a group of
near duplicates of any size in linear time. If a pivot doesn't match all its members, they may still match each other.
They are rebucketed by their rarest shingles (prefix filtering), which loses no matches and separates documents that
only share boilerplate. Members still unresolved after this second round are compared in tiles of bounded size.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stratamart.llm.arrays import mix64, sizes_to_offsets, reduce_rows, run_offsets
from stratamart.llm.batches import apply_text_udf, struct_array
from stratamart.llm.groups import aggregate_by_key
from stratamart.llm.words import Words, build_translation_table, hash_ngrams
from stratamart.operators.components import connected_components
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import limit_output_partitions
from stratamart.storage.scratch import Stage, materialize, staging, with_partition_limit

_MINHASHES_PER_HALF = 2
# Smaller sets count as this many shingles, since a tile's runtime also grows with its number of sets.
_MIN_TILE_LOAD = 256
_SKETCH_SCHEMA = "struct<size: long, digest: binary, halves: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if the Jaccard similarity of their shingle sets is at least `percent`%.

    `miss_chance` bounds the probability that two documents exactly at the threshold share no LSH key; this false
    negative rate drops quickly above the threshold. `tile_shingles` is the approximate shingle count per tile side.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-5
    tile_shingles: int = 2**16

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_chance < 1):
            raise ValueError(
                "Expected a percentage from 1 to 100 and a chance between 0 and 1"
            )

    def half_keys(self) -> int:
        """Return the minimum number of half keys that keeps the false negative rate within `miss_chance`."""
        collision_prob = (self.percent / 100) ** _MINHASHES_PER_HALF
        miss_probs = (
            (
                m,
                (1 - collision_prob) ** (m - 1)
                * (1 - collision_prob + m * collision_prob),
            )
            for m in itertools.count(2)
        )
        return next(m for m, miss_prob in miss_probs if miss_prob <= self.miss_chance)

    def holds(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its cluster's minimum id) and `kept` (it has that id).

    Shingles are word n-grams with A-Z lowercased, compared by 64-bit hash. A text shorter than one shingle is treated
    as a single shingle. Rows with no words, a null text or a null id never match and are kept. Rows that share an id
    are treated as one document with the matches of all its texts. Other columns are ignored.
    """
    sketch = apply_text_udf(
        lambda texts: _compute_minhash_sketches(texts, config), _SKETCH_SCHEMA
    )
    with staging(docs.sparkSession, "near-duplicates") as write:
        stage = with_partition_limit(write)
        sketches = write(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
        # Deduplicate identical shingle sets, keeping the minimum doc_id as the representative.
        representatives = stage(
            valid_sketches.groupBy("digest", "halves").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        exact_matches = valid_sketches.selectExpr("digest", "doc_id AS pivot").join(
            representatives.drop("halves"), "digest"
        )
        edge_dfs = [
            exact_matches.filter("pivot != doc_id"),
            *_find_similarity_edges(docs, representatives, config, stage),
        ]

        edges = stage(
            union_all(
                edge_df.selectExpr("pivot AS a", "doc_id AS b") for edge_df in edge_dfs
            )
        )
        labels = connected_components(edges).toDF("doc_id", "component")
        min_ids = labels.join(
            aggregate_by_key(labels, "component", F.min("doc_id").alias("least")),
            "component",
        )
        component_id = coalesce("least", "doc_id")
        clusters = sketches.join(min_ids, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(limit_output_partitions(clusters), "classes")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows that `cluster_near_duplicates` keeps. For duplicate ids, keep the text that sorts first."""
    dropped_ids = (
        cluster_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    docs_with_id = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = (
        docs_with_id.withColumn("place", row_number)
        .filter("place = 1")
        .join(dropped_ids, "doc_id", "anti")
    )
    return limit_output_partitions(
        deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))
    )


def _find_similarity_edges(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, stage: Stage
) -> list[DataFrame]:
    """Return enough verified edges (`pivot`, `doc_id`) to connect every matching pair of candidates."""
    candidates = stage(_pair_with_pivots(stage(_compute_lsh_keys(sketches))))
    candidate_ids = candidates.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    shingles = apply_text_udf(
        lambda texts: _compute_shingle_sets(texts, config.shingle_words), "array<long>"
    )
    # The candidates grow with the corpus. The merge hints stop Spark from broadcasting them when they happen to be few.
    texts = (
        docs.select("doc_id", "text")
        .join(candidate_ids.hint("merge"), "doc_id", "semi")
        .distinct()
    )
    shingle_sets = stage(
        limit_output_partitions(texts).select("doc_id", shingles.alias("shingles"))
    ).hint("merge")

    lsh_pairs = stage(_verify_candidate_pairs(candidates, shingle_sets, config))
    unresolved_sets = stage(
        shingle_sets.join(
            _find_unresolved_members(lsh_pairs).select("doc_id").distinct(),
            "doc_id",
            "semi",
        )
    ).hint("merge")
    if unresolved_sets.isEmpty():
        return [lsh_pairs.filter("linked")]
    prefix_pairs = stage(
        _verify_candidate_pairs(
            _pair_with_pivots(
                stage(_compute_prefix_filter_keys(unresolved_sets, config))
            ),
            unresolved_sets,
            config,
        )
    )
    return [
        lsh_pairs.filter("linked"),
        prefix_pairs.filter("linked"),
        _find_edges_in_tiles(prefix_pairs, unresolved_sets, config),
    ]


def _compute_shingle_sets(texts: pa.Array, ngram_size: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words.of(texts, build_translation_table(lower_case=True))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    shingle_sets = []
    for start, end in itertools.pairwise(words.offsets.tolist()):
        if end - start >= ngram_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            shingle_sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    offsets = sizes_to_offsets(np.array([len(shingles) for shingles in shingle_sets]))
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(shingle_sets).view(np.int64)
    )


def _compute_minhash_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    shingle_sets = _compute_shingle_sets(texts, config.shingle_words)
    shingles = shingle_sets.values.to_numpy().view(np.uint64)
    offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    num_half_keys = config.half_keys()
    multipliers = mix64(
        np.arange(1, num_half_keys * _MINHASHES_PER_HALF + 1, dtype=np.uint64)
    ) | np.uint64(1)
    half_keys = np.zeros((len(texts), num_half_keys), np.uint64)
    for hash_idx, multiplier in enumerate(multipliers):
        half_keys[:, hash_idx // _MINHASHES_PER_HALF] += mix64(
            reduce_rows(np.minimum, shingles * multiplier, offsets) ^ multiplier
        )
    return struct_array(
        {
            "size": np.diff(offsets),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ]
            ),
            "halves": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * num_half_keys,
                half_keys.ravel().view(np.int64),
            ),
        }
    )


def _compute_lsh_keys(sketches: DataFrame) -> DataFrame:
    """Compute each document's LSH `keys`, and a `weight` that is highest for a group's most representative member.

    A key can collide only if both its halves do, so half keys unique to one document are filtered out first.
    """
    half_keys = sketches.select(
        "doc_id", F.hash("digest").alias("variant"), explode("halves").alias("half")
    )
    shared_half_keys = half_keys.join(
        aggregate_by_key(half_keys, "half").filter("members > 1"), "half"
    )
    half_keys_by_doc = shared_half_keys.groupBy("doc_id", "variant").agg(
        sort_array(collect_list("half")).alias("halves"),
        F.sum("members").alias("weight"),
    )
    keys_expr = "flatten(transform(halves, (b, place) -> transform(slice(halves, 1, place), a -> xxhash64(a, b))))"
    return half_keys_by_doc.filter("size(halves) > 1").selectExpr(
        "doc_id", "weight", f"{keys_expr} AS keys"
    )


def _compute_prefix_filter_keys(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute `keys` and `weight` by prefix filtering: matching sets must overlap in their few rarest shingles."""
    sets_with_size = shingle_sets.select(
        "*",
        F.hash("shingles").alias("variant"),
        F.size("shingles").cast("long").alias("size"),
    )
    exploded = sets_with_size.select(
        "doc_id", "variant", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = exploded.join(
        aggregate_by_key(exploded, "shingle").filter("members > 1"), "shingle"
    )
    sorted_by_frequency = sort_array(collect_list(struct("members", "shingle")))
    # Shingles unique to one set are the rarest, so they count toward the prefix length despite being filtered out.
    prefix_size = count("*") - expr(f"({config.percent} * size + 99) div 100") + 1
    prefix = F.slice(
        sorted_by_frequency, 1, greatest(prefix_size, lit(0)).cast("int")
    ).alias("prefix")
    prefixes = (
        shared_shingles.groupBy("doc_id", "variant", "size")
        .agg(prefix)
        .filter("size(prefix) > 0")
    )
    weight_expr = "aggregate(prefix.members, 0L, (total, members) -> total + members)"
    return prefixes.selectExpr(
        "doc_id", f"{weight_expr} AS weight", "prefix.shingle AS keys"
    )


def _pair_with_pivots(keyed_docs: DataFrame) -> DataFrame:
    """Return the distinct pairs of each document with the `pivot` (highest-weight member) of each of its buckets."""
    bucket_entries = keyed_docs.select("doc_id", "weight", explode("keys").alias("key"))
    pivots = aggregate_by_key(
        bucket_entries,
        "key",
        F.max(struct("weight", "doc_id"))["doc_id"].alias("pivot"),
    )
    pairs = bucket_entries.join(pivots.filter("members > 1"), "key")
    return pairs.filter("pivot != doc_id").select("pivot", "doc_id").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs_with_shingles = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    )
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    size = F.size("shingles").cast("long")
    is_match = config.holds(intersection_size, size + F.size("pivot_shingles"))
    return pairs_with_shingles.select(
        "pivot", "doc_id", is_match.alias("linked"), size.alias("size")
    )


def _find_unresolved_members(compared_pairs: DataFrame) -> DataFrame:
    """Return the members of pivots that don't connect them all, with each pivot's total unmatched and matched sizes."""
    conditions = {"open_size": ~col("linked"), "linked_size": col("linked")}
    effective_size = greatest("size", lit(_MIN_TILE_LOAD))
    totals = (
        F.sum(when(condition, effective_size).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return compared_pairs.join(
        aggregate_by_key(compared_pairs, "pivot", *totals).filter(
            "members > 1 AND open_size > 0"
        ),
        "pivot",
    )


def _find_edges_in_tiles(
    compared_pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Hash each pivot's members into blocks, unmatched ones first, and compare each unmatched block with all blocks."""
    num_unmatched_blocks, num_matched_blocks = (
        ceil(col(size_col) / config.tile_shingles)
        for size_col in ("open_size", "linked_size")
    )
    doc_hash = xxhash64("doc_id")
    is_match = col("linked")
    block = when(
        is_match, num_unmatched_blocks + pmod(doc_hash, num_matched_blocks)
    ).otherwise(pmod(doc_hash, num_unmatched_blocks))
    partner_blocks = sequence(
        lit(0),
        when(is_match, num_unmatched_blocks).otherwise(
            num_unmatched_blocks + num_matched_blocks
        )
        - 1,
    )
    block_assignments = _find_unresolved_members(compared_pairs).select(
        "pivot",
        "doc_id",
        "linked",
        block.alias("block"),
        partner_blocks.alias("partners"),
    )
    tiles = block_assignments.join(shingle_sets, "doc_id").withColumn(
        "partner", explode("partners")
    )
    tiles = tiles.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    grouped = tiles.drop("partners", "partner").groupBy("pivot", "low", "high")
    return grouped.applyInArrow(find_tile_edges, "pivot long, doc_id long")


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each set in the lower block with every set in the tile, keeping only edges that merge components."""
    shingle_sets = tile["shingles"].combine_chunks()
    doc_ids = tile["doc_id"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    unique_shingles, codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    components = np.where(tile["linked"].to_numpy(), -1, np.arange(len(doc_ids)))
    edges = []
    for row_idx in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
        in_other_component = components != components[row_idx]
        if not in_other_component.any():
            break
        shingle_mask = np.zeros(len(unique_shingles), np.int32)
        shingle_mask[codes[offsets[row_idx] : offsets[row_idx + 1]]] = 1
        intersection_sizes = np.add.reduceat(
            shingle_mask.take(codes), offsets[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            in_other_component
            & config.holds(intersection_sizes, sizes + sizes[row_idx])
        )
        merged_components, first_per_component = np.unique(
            components[matches], return_index=True
        )
        edges += [
            (doc_ids[row_idx], other_id)
            for other_id in doc_ids[matches[first_per_component]]
        ]
        components[np.isin(components, merged_components)] = components[row_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["pivot", "doc_id"]
    )
