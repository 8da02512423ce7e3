"""Tests that SimHash fingerprints match a reference and the block tables find exactly the near-duplicate pairs."""

import random
import re
import struct
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from eventlens.folders import Workspace
from eventlens.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return struct.unpack("q", struct.pack("Q", bits))[0]


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words, votes = (
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").lower().encode()),
        [0] * 64,
    )
    for start in range(len(words)):
        term, term_hash = words[start : start + 3], 42
        for word in term:
            term_hash = xxhash.xxh64_intdigest(word, term_hash)
        weight = min(sum(map(len, term)), simhash.MAX_TERM_WEIGHT)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        generate_text(2, 40, "ru").upper(),
        "x" * 500 + " " + "y" * 500,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    expected = {(doc_id, reference_simhash(text)): 1 for doc_id, text in rows}
    assert (
        collect_row_counts(simhash.simhash(make_documents_df(spark, rows))) == expected
    )
    assert simhash.simhash(make_documents_df(spark, [])).isEmpty()


def test_small_edits_flip_few_bits(spark):
    text = generate_text(1, 2000)
    fingerprints = dict(
        simhash.simhash(
            make_documents_df(
                spark,
                enumerate([text, mutate_text(text, 1, 3), generate_text(2, 2000)]),
            )
        ).collect()
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1])
        <= 6
        < 20
        <= hamming_distance(fingerprints[0], fingerprints[2])
    )


@pytest.mark.parametrize(
    "radius, blocks, tile_rows", [(3, 6, 512), (4, 5, 9), (0, 1, 512)]
)
def test_finds_each_near_duplicate_pair_once(
    spark, monkeypatch, radius, blocks, tile_rows
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 5))
        )
        for i in range(400)
    ]
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame(
            [(value,) for value in [*fingerprints, None]], "fingerprint BIGINT"
        )
    )

    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert collect_row_counts(
        simhash.find_near_duplicate_pairs(fingerprints_df, radius, blocks)
    ) == Counter(expected_pairs)
    expected_counts = [
        (a, sum(hamming_distance(a, b) <= radius for b in fingerprints) - 1)
        for a in fingerprints
    ]
    assert collect_row_counts(
        simhash.count_near_duplicates(fingerprints_df, radius, blocks),
        "fingerprint",
        "n_near",
    ) == Counter([*expected_counts, (None, 0)])


def test_search_does_not_broadcast_corpus_sized_data(
    spark, tmp_path, monkeypatch, capsys
):
    original_save = Workspace.save

    def explain_and_save(workspace, df):
        df.explain()
        return original_save(workspace, df)

    monkeypatch.setattr(Workspace, "save", explain_and_save)
    spark.range(200).selectExpr(
        "xxhash64(id div 2) ^ (id % 2) AS fingerprint"
    ).write.parquet(f"{tmp_path}/prints")
    counts_df = simhash.count_near_duplicates(spark.read.parquet(f"{tmp_path}/prints"))
    counts_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert collect_row_counts(counts_df, "n_near") == {(1,): 200}
