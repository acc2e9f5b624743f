"""Tests that decontamination detects verbatim and paraphrased benchmark leaks without flagging clean documents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stratamart.llm.decontamination import (
    LeakSearchConfig,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
)
from stratamart.llm.latent import (
    Passages,
    TfidfWeighting,
    compute_idf,
    compute_latent_basis,
    to_term_ids,
)
from stratamart.llm.reports import benchmark_leaks
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    generate_random_strings,
    read_texts,
)
from tests.support import runs


def find_leaked_item_ids(spark, texts, items, config=LeakSearchConfig()):
    leaks_df = find_leaks(
        create_docs_df(spark, enumerate(texts)),
        create_docs_df(spark, items).toDF("item_id", "text"),
        config,
    )
    return [
        row.item_id
        for row in sorted(leaks_df.select("doc_id", "leaks.item_id").collect())
    ]


def test_common_subsequence_length_matches_brute_force():
    for first, second in pairwise(
        generate_random_strings(list("abc"), 300, longest=90)
    ):
        assert common_subsequence_length(
            first, second
        ) == brute_force.longest_common_subsequence_length(first, second)


def test_idf_and_latent_basis_match_full_matrix_computation(spark):
    generator = TextGenerator()
    texts = [generator.text(10 + i) for i in range(150)]
    docs_df = create_docs_df(spark, enumerate(texts))
    corpus = Passages.of(pa.array(texts))
    idf = compute_idf(docs_df)
    rows = corpus.sorted_rows(to_term_ids(corpus.words), -1)
    for term in to_term_ids(corpus.words[:20]):
        assert np.isclose(
            idf[term],
            1 + np.log((1 + len(rows)) / (1 + (rows == term).any(axis=1).sum())),
        )

    queries = Passages.of(pa.array([generator.text(30) for _ in range(40)]))
    weighting = TfidfWeighting.for_queries(queries, idf)
    identity = np.eye(len(weighting.weights))
    submatrices = [
        weighting.vectors(passages).normalised()
        @ identity
        / np.sqrt(len(passages.starts))
        for passages in (corpus, queries)
    ]
    matrix = np.vstack(submatrices)
    basis = compute_latent_basis(docs_df, queries, weighting, rank=10, passes=2)
    np.testing.assert_allclose(basis.T @ basis, np.eye(10), atol=1e-4)
    assert np.sum((matrix @ basis) ** 2) > 0.9 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:10] ** 2
    )


def test_paraphrase_recall_is_close_to_all_pairs_search(spark):
    generator = TextGenerator()
    items = {item_id: generator.text(20 + item_id % 50) for item_id in range(400)}
    paraphrases = [
        generator.edited(items[i], len(items[i].split()) // 4) for i in range(0, 400, 4)
    ]
    texts = [
        f"{generator.text(i)} {text.upper()} {generator.text(40)}"
        for i, text in enumerate(paraphrases)
    ]
    actual = find_leaked_item_ids(
        spark, texts + [generator.text(300) for _ in range(300)], items
    )

    def find_expected_item_ids(text):
        words = text.replace(".", "").split()
        words_by_item = {
            item_id: item.replace(".", "").split() for item_id, item in items.items()
        }
        return [
            item_id
            for item_id, item in words_by_item.items()
            if common_subsequence_length(item, words) >= 0.7 * len(item)
        ]

    assert sum(
        leaks == find_expected_item_ids(text) != []
        for leaks, text in zip(actual, paraphrases)
    ) >= 0.95 * len(paraphrases)
    assert not any(actual[len(paraphrases) :])


def test_detects_short_quotes_at_every_item_and_text_offset(spark):
    generator = TextGenerator()
    items = {item_id: generator.text(48) for item_id in range(200)}
    # The text is synthetic. A 12-word quote is one word below the leak threshold.
    spans = [
        (start, start + length)
        for length in range(12, 21)
        for start in range(48 - length + 1)
    ]
    quotes = [
        " ".join(items[i % 200].split()[start:end])
        for i, (start, end) in enumerate(spans)
    ]
    texts = [
        f"{generator.text(offset)} {quote} {generator.text(offset % 3 * 20)}"
        for quote in quotes
        for offset in range(32)
    ]
    overlaps = brute_force.find_ngram_overlaps(dict(enumerate(texts)), items)
    assert find_leaked_item_ids(spark, texts, items) == [
        sorted(item_ids) for item_ids in overlaps.values()
    ]


def test_common_word_quote_matches_all_items_without_crossing_document_boundaries(
    spark,
):
    generator = TextGenerator()
    # A synthetic phrase whose words are frequent enough to be excluded from the latent space.
    phrase_parts = ["tra-la-la"] * 4 + ["tra"]
    quote = " ".join(phrase_parts)
    halves = [" ".join(phrase_parts[:2]), " ".join(phrase_parts[2:])]
    items = {
        item_id: f"{generator.text(32)} {quote} {generator.text(35)}"
        for item_id in range(5)
    }
    docs_df = create_docs_df(
        spark, enumerate([quote, f"{quote} " * 2000, *halves * 50])
    )
    config = LeakSearchConfig(block_bytes=1200, blocks_per_pass=1)
    leaks_df = find_leaks(
        docs_df, create_docs_df(spark, items).toDF("item_id", "text"), config
    )
    rows = sorted(
        leaks_df.select(
            "doc_id", "leaks.item_id", "leaks.cosine", "leaks.overlap"
        ).collect()
    )
    assert [row.item_id for row in rows] == [list(items)] * 2 + [[]] * 100
    assert (rows[0].cosine, rows[0].overlap) == ([0.0] * 5, [13 / 80] * 5)


def test_detects_leaks_when_all_items_are_shorter_than_ngram_size(spark):
    generator = TextGenerator()
    item = generator.text(10)
    assert find_leaked_item_ids(
        spark, [f"{generator.text(20)} {item}", "one", None], {1: item}
    ) == [[1], [], []]


def test_handles_multiple_blocks_skewed_items_long_texts_and_invalid_items(spark):
    generator = TextGenerator()
    items = [(item_id, generator.text(40)) for item_id in range(6)]
    texts = [f"{generator.text(30)} {items[0][1]}" for _ in range(100)]
    texts += [
        f"{generator.text(200_000)} {items[4][1]} and {items[5][1]}",
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    actual = find_leaked_item_ids(
        spark,
        texts,
        [*items, items[0], (7, None), (8, "too short")],
        LeakSearchConfig(block_bytes=800),
    )
    assert actual == [[0]] * 100 + [[4, 5]] + [[]] * (1 + len(EDGE_CASE_TEXTS))


def test_searches_large_benchmark_in_bounded_passes(spark):
    generator = TextGenerator()
    items = {item_id: generator.text(40) for item_id in range(9)}
    texts = [
        *items.values(),
        " ".join(items.values()),
        *[items[0]] * 20,
        generator.text(200),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        *([item_id] for item_id in items),
        list(items),
        *[[0]] * 20,
        *[[]] * (1 + len(EDGE_CASE_TEXTS)),
    ]
    docs_df = create_docs_df(spark, enumerate(texts)).selectExpr(
        "*", "1 AS leaks", "2 AS digest", "3 AS earlier", "4 AS row"
    )
    config = LeakSearchConfig(block_bytes=800, blocks_per_pass=1)
    leaks_df = find_leaks(
        docs_df, create_docs_df(spark, items).toDF("item_id", "text"), config
    )
    assert leaks_df.columns == docs_df.columns
    assert (
        leaks_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("in_balanced_batches")
        == 1
    )
    rows = sorted(
        leaks_df.select("doc_id", "leaks.item_id", "digest", "earlier", "row").collect()
    )
    assert rows == [
        (doc_id, item_ids, 2, 3, 4) for doc_id, item_ids in enumerate(expected)
    ]


def test_loose_paraphrase_is_a_leak_only_when_answer_is_present(spark):
    question = "which river flows through the old walled town that traders called the amber gate of the north"
    paraphrase = (
        "what river runs through the old walled city known to traders as the amber gate"
    )
    benchmark_df = spark.createDataFrame(
        [(1, question, "the Velmora")], "item_id long, text string, answer string"
    )
    texts = [
        f"{paraphrase}? It is the Velmora.",
        f"{paraphrase}? Nobody knows.",
        "the Velmora",
        *map(TextGenerator().text, range(300)),
    ]
    clean_df = drop_leaks(create_docs_df(spark, enumerate(texts)), benchmark_df)
    assert sorted(clean_df.collect()) == list(enumerate(texts))[1:]


@runs(benchmark_leaks, on=["sample"])
def test_report_matches_brute_force_ngram_overlaps(result, data_dir):
    overlaps = brute_force.find_ngram_overlaps(
        read_texts(data_dir), read_texts(data_dir, "benchmark")
    )
    expected = {
        doc_id: (bool(item_ids), ",".join(map(str, sorted(item_ids))))
        for doc_id, item_ids in overlaps.items()
    }
    assert {
        row["doc_id"]: (row["contaminated"], row["items"]) for row in result
    } == expected
