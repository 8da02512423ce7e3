"""Tests that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import arrays, jaccard, links, queries
from eventlens.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    brute_force_components,
    make_documents_df,
    mutate_text,
    generate_text,
    stored_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")
TEXTS = st.none() | st.text("aAb é\n\x00", max_size=60) | st.text("ab", min_size=30)


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_jaccard_components(rows, width, threshold_pct):
    ids = [row[0] for row in rows]
    sets = [make_shingles(row[1], width) for row in rows]

    def is_linked(i, j):
        smaller, larger = sorted([len(sets[i]), len(sets[j])])
        overlap = (
            len(sets[i] & sets[j]) if 100 * smaller >= threshold_pct * larger else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (smaller + larger - overlap)

    return Counter(
        (ids[i], len(sets[i]), *result)
        for i, result in enumerate(brute_force_components(ids, is_linked))
    )


def make_edge_case_rows():
    base = generate_text(1, 150)
    passage = generate_text(2, 120)
    long_text = generate_text(3, 60_000)
    texts = [mutate_text(base, seed, seed % 5) for seed in range(70)]
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100, 150)]
    texts += [
        " ".join(generate_text(4, 400).split()[shift : shift + 100])
        for shift in range(0, 200, 5)
    ]
    texts += [
        long_text,
        mutate_text(long_text, 1, 200),
        base.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, base),
        (None, "all alone"),
        (None, None),
        (7, generate_text(5, 30)),
        (900, "twice"),
        (900, "twice"),
    ]
    return [*enumerate(texts), *id_edge_cases]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 5))
def test_hashed_shingle_overlaps_match_exact_overlaps(texts, width):
    hashed_sets = shingle_sets(pa.array(texts, pa.string()), width)
    exact_sets = [make_shingles(text, width) for text in texts]
    assert arrays.overlaps(hashed_sets, hashed_sets).tolist() == [
        [len(a & b) for b in exact_sets] for a in exact_sets
    ]


def test_overlaps_are_independent_of_chunk_size(monkeypatch):
    sets = shingle_sets(pa.array([generate_text(seed, 300) for seed in range(5)]), 1)
    expected = arrays.overlaps(sets, sets)
    monkeypatch.setattr(arrays, "MAX_CELLS", 35)
    assert np.array_equal(arrays.overlaps(sets, sets), expected)


@pytest.mark.parametrize(
    "width, percent, block_nodes", [(4, 85, 256), (5, 80, 6), (1, 40, 20)]
)
def test_links_match_brute_force(spark, monkeypatch, width, percent, block_nodes):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_NODES", block_nodes)
    rows = make_edge_case_rows()
    joined_df = jaccard.jaccard_join(
        make_documents_df(spark, rows), width, percent / 100
    )
    assert collect_row_counts(
        joined_df, *RESULT_COLUMNS
    ) == brute_force_jaccard_components(rows, width, percent)


@pytest.mark.parametrize("count_links", [True, False])
def test_large_cluster_optimization_preserves_results(spark, monkeypatch, count_links):
    monkeypatch.setattr(links, "MIN_CLAN_NODES", 5)
    monkeypatch.setattr(jaccard, "MIN_BLOCK_NODES", 4)
    rows, expected = make_edge_case_rows(), Counter()
    for (
        doc_id,
        n_shingles,
        n_links,
        component_id,
    ), count in brute_force_jaccard_components(rows, 5, 80).items():
        expected[
            (
                (doc_id, n_shingles, component_id, n_links)
                if count_links
                else (doc_id, n_shingles, component_id)
            )
        ] += count
    joined_df = jaccard.jaccard_join(
        make_documents_df(spark, rows), count_links=count_links
    )
    assert collect_row_counts(joined_df.drop("content")) == expected


@pytest.mark.parametrize("count_links", [True, False])
def test_comparison_count_is_linear_in_cluster_size(
    spark, monkeypatch, comparisons, count_links
):
    monkeypatch.setattr(links, "MIN_CLAN_NODES", 50)
    monkeypatch.setattr(jaccard, "MIN_BLOCK_NODES", 16)
    comparison_count = comparisons(jaccard)
    words = generate_text(1, 200).split()
    n_copies = 4000
    rows = [
        (i, " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]]))
        for i in range(n_copies)
    ]
    joined_df = jaccard.jaccard_join(
        make_documents_df(spark, [*rows, (n_copies, generate_text(2, 200))]),
        count_links=count_links,
    )
    assert collect_row_counts(joined_df, "component_id") == {
        (0,): n_copies,
        (n_copies,): 1,
    }
    assert not count_links or collect_row_counts(joined_df, "n_links") == {
        (n_copies - 1,): n_copies,
        (0,): 1,
    }
    assert n_copies < comparison_count.value < 60 * n_copies


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    joined_df = jaccard.jaccard_join(
        make_documents_df(spark, rows), width=1, threshold=0.85
    )
    assert collect_row_counts(joined_df, *RESULT_COLUMNS) == Counter(
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 0, 3)]
    )


def test_prefix_extension_stops_before_frequent_shingles():
    assert (
        jaccard.choose_prefix_level(np.array([2] * 100), size=100, least_overlap=85)
        == jaccard.MAX_PREFIX_LEVEL
    )
    assert (
        jaccard.choose_prefix_level(
            np.array([2] * 18 + [5000] * 82), size=100, least_overlap=85
        )
        == 3
    )
    assert (
        jaccard.choose_prefix_level(
            np.array([2] * 16 + [5000] * 84), size=100, least_overlap=85
        )
        == 1
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (5, mutate_text(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (8, None),
        (9, ""),
        (4, generate_text(2, 50)),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        make_documents_df(spark, [rows[1], *rows[4:]])
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, recorded_medium):
    rows = stored_rows(recorded_medium, "documents", "doc_id", "text")
    assert collect_row_counts(
        queries.near_duplicate_documents(spark, recorded_medium), *RESULT_COLUMNS
    ) == brute_force_jaccard_components(rows, 4, 85)
