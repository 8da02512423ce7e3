"""Tests that sequence packing preserves every token, places chunks contiguously and wastes little capacity."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm import queries
from eventlens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    place,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def expected_pieces(rows, vocabulary_path, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_lengths(placements, capacity):
    """Return sequence lengths, asserting that the ``(sequence_id, offset, length)`` placements fit without gaps."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return list(end_offsets.values())


def brute_force_min_bins(lengths, capacity):
    """Return the minimum bin count by trying all pairings. Assumes no three items fit in one bin."""
    if not lengths:
        return 0
    first, *rest = lengths
    remainders = (
        rest[:i] + rest[i + 1 :]
        for i, other in enumerate(rest)
        if first + other <= capacity
    )
    return 1 + min(
        brute_force_min_bins(remaining, capacity) for remaining in [rest, *remainders]
    )


@given(st.lists(st.integers(0, 30)).map(sorted))
def test_bins_are_gapless_and_at_most_one_is_half_empty(lengths):
    sequence_lengths = get_sequence_lengths(zip(*place(lengths, 30), lengths), 30)
    assert sum(length <= 15 for length in sequence_lengths) <= 1


@settings(deadline=None)
@given(st.lists(st.integers(11, 30), max_size=8).map(sorted))
def test_large_items_are_matched_optimally(lengths):
    assert len(set(place(lengths, 30)[0])) == brute_force_min_bins(lengths, 30)


def test_small_item_is_placed_in_best_fit_bin():
    assert place([4, 20, 25, 28], 30) == ([1, 2, 1, 0], [25, 0, 0, 0])


def test_chunks_round_trip_through_packed_sequences(spark, word_bpe):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5000),
        *(generate_text(seed, seed % 30) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "one")] * 100]
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(make_documents_df(spark, rows), word_bpe, 64, end_id=1)
    )
    packed_df = pack_chunks(chunks_df, 64, shard_pieces=100)
    expected = list(expected_pieces(rows, word_bpe, 64))
    assert collect_row_counts(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    assert collect_row_counts(packed_df, "row") == {("mine",): len(expected)}

    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).where("length <= 64").collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_empty_input_null_lengths_and_oversized_chunks(spark, word_bpe):
    assert pack_chunks(
        tokenize_and_chunk(make_documents_df(spark, []), word_bpe, 8, end_id=1), 8
    ).isEmpty()
    chunks_df = spark.createDataFrame(
        [(None, "x"), (9, "y")], "length INT, offset STRING"
    )
    assert collect_row_counts(pack_chunks(chunks_df, 9)) == Counter(
        [(9, 0, 0), (None, 0, 9)]
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(chunks_df, 8)


def test_query_sequence_count_is_near_optimal(spark, recorded, word_bpe):
    packed_rows = queries.packed_pieces(spark, recorded).collect()
    expected = expected_pieces(
        stored_rows(recorded, "documents", "doc_id", "text"), word_bpe, 4096
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = get_sequence_lengths(
        ((row.sequence_id, row.offset, row.length) for row in packed_rows), 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
