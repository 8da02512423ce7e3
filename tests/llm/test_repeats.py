"""Tests that substring deduplication exactly matches a single-pass reference that tracks every window seen."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries, repeats, suffixes
from eventlens.llm.arrays import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    mutate_text,
    generate_text,
    stored_rows,
)

BINARY_TEXTS = st.lists(
    st.text("ab", max_size=70).map(str.encode), min_size=1, max_size=5
)


def reference_remove_repeats(rows, width):
    """Map each document ID to its size in bytes, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(content[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        )
    return results


def assert_matches_reference(spark, rows, width):
    actual = repeats.remove_duplicate_substrings(
        make_documents_df(spark, rows), width
    ).collect()
    expected = reference_remove_repeats(rows, width)
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        assert (row.n_bytes, row.spans, row.kept) == expected[row.doc_id]


@settings(deadline=None)
@given(BINARY_TEXTS, st.integers(1, 20), st.integers(1, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width, ngram_size
):
    content = RaggedArray.of_bytes(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "STRETCH", 16)
        runs = suffixes.split_into_anchor_runs(content, width, min(ngram_size, width))
    anchors, covered = {}, []
    for text_index, start, count, anchor, is_periodic in zip(*runs):
        windows = [
            content.values[offset : offset + width].tobytes()
            for offset in range(start, start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert is_periodic or len(set(windows)) == count
        covered += [
            (text_index, offset - content.offsets[text_index])
            for offset in range(start, start + count)
        ]
    assert covered == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]


@settings(deadline=None)
@given(BINARY_TEXTS, st.integers(1, 14))
def test_radix_sort_marks_first_occurrences(texts, width):
    texts = [text.ljust(width) for text in texts]
    windows = [
        text[offset : offset + width]
        for text in texts
        for offset in range(len(text) - width + 1)
    ]
    mask = suffixes.first_occurrence_mask(
        RaggedArray.of_bytes(pa.array(texts)), np.zeros(len(texts)), width
    )
    assert mask.tolist() == [
        windows.index(window) == i for i, window in enumerate(windows)
    ]


@pytest.mark.parametrize("width", [100, 7, 1])
def test_edge_case_documents_match_reference(spark, width):
    base = generate_text(1, 300, "de")
    long_text = generate_text(2, 70_000)
    texts = [
        long_text,
        base,
        mutate_text(base, 1, 3),
        base,
        "a" * 3000,
        "xy" * 51,
        f"{long_text[5000:5099]}|{long_text[9000:9100]}",
    ]
    texts += [long_text[200_000:300_000], long_text[-60:] + base[:60], *EDGE_CASE_TEXTS]
    assert_matches_reference(
        spark,
        [
            *enumerate(texts, -2),
            (50, generate_text(3, 99)),
            (50, generate_text(3, 99)),
            (None, base),
        ],
        width,
    )


def test_splitting_skewed_buckets_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BUCKET_SEGMENTS", 5)
    shared_line = generate_text(0, 40)
    rows = [
        (
            i,
            f"{generate_text(i, 25)} {shared_line[: 50 + i]} {generate_text(i % 30 + 500, 25)}",
        )
        for i in range(120)
    ]
    assert_matches_reference(spark, rows, 100)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, recorded_medium):
    expected = reference_remove_repeats(
        stored_rows(recorded_medium, "documents", "doc_id", "text"), 100
    )
    assert collect_row_counts(
        queries.repeated_passages(spark, recorded_medium)
    ) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in expected.items()
    )
