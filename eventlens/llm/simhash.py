"""SimHash fingerprinting and near-duplicate search, using only DataFrame operations.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
)

from eventlens.folders import Workspace
from eventlens.llm.documents import WORD_PATTERN
from eventlens.operators.joins import build_lookup_table

BITS = 64
MAX_TERM_WEIGHT = 32
# To limit skew, the self-join of a large bucket is split into tiles of about this many fingerprints per side.
TILE_ROWS = 512


def simhash(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = 3
) -> DataFrame:
    """Return one row per value of ``keys``, with the 64-bit ``fingerprint`` of its ``text``.

    A term is a lowercased word plus the next ``term_words - 1`` words. Each occurrence votes for the
    set bits of its hash and against the others. Its weight is its length in bytes, capped at
    ``MAX_TERM_WEIGHT``: longer words are rarer, and unlike corpus frequency, length keeps fingerprints
    comparable across corpora. A bit is set on a strict weighted majority, so a tie leaves it unset.

    A null text or one without words has fingerprint 0, and long texts are not truncated. Rows with
    equal keys, including null keys, are aggregated together, so duplicating a row has no effect. Vote
    counters are 31 bits wide, which is enough for 700 MB of text per key. Other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    word_columns = [f"word_{i}" for i in range(term_words)]
    shifted_words = [
        "words",
        *(f"slice(words, {i + 1}, size(words))" for i in range(1, term_words)),
    ]
    length_expr = " + ".join(
        f"coalesce(octet_length({column}), 0)" for column in word_columns
    )
    terms = (
        docs.select(*keys, regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
        .toDF(*key_aliases, "words")
        .select(
            *key_aliases,
            inline_outer(expr(f"arrays_zip({', '.join(shifted_words)})")).alias(
                *word_columns
            ),
        )
        .selectExpr(
            *key_aliases,
            f"xxhash64({', '.join(word_columns)}) AS hash",
            f"bigint(least({length_expr}, {MAX_TERM_WEIGHT})) AS weight",
        )
    )
    # Each sum packs the vote counters of two bits, one per 32-bit half. Partial aggregation completes
    # each document within its task, so only one row of sums per document is shuffled.
    half = BITS // 2
    sum_exprs = [
        f"sum((shiftright(hash, {bit}) & {1 << half | 1}L) * weight) AS for_{bit}"
        for bit in range(half)
    ]
    vote_exprs = [f"(for_{bit} & {(1 << half) - 1}L)" for bit in range(half)]
    vote_exprs += [f"shiftright(for_{bit}, {half})" for bit in range(half)]
    bit_exprs = [
        f"if(2 * {votes} > total, shiftleft(1L, {bit}), 0L)"
        for bit, votes in enumerate(vote_exprs)
    ]
    return (
        terms.groupBy(*key_aliases)
        .agg(F.sum("weight").alias("total"), *map(expr, sum_exprs))
        .selectExpr(*key_aliases, " | ".join(bit_exprs))
        .toDF(*keys, "fingerprint")
    )


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    left, right = (
        col(column) if isinstance(column, str) else column for column in (left, right)
    )
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return all pairs of distinct fingerprints within Hamming distance ``radius`` as ``low, high, distance``.

    The bits are split into ``blocks`` blocks, with one hash table keyed on each combination of
    ``blocks - radius`` of them. A near-duplicate pair differs in at most ``radius`` blocks, so it shares
    a key in at least one table. Only the first such table emits it. The defaults give 20 tables with
    keys of about 32 bits, which suits billions of fingerprints.

    Fingerprints are deduplicated before the search; join back to ``fingerprints`` to get their
    documents. Null fingerprints and other columns are ignored.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"Need 0 <= radius < blocks <= {BITS}")
    masks = [f"{mask}L" for mask in _table_masks(radius, blocks)]
    entries = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .selectExpr(
            "fingerprint", f"posexplode(array({', '.join(masks)})) AS (table_no, mask)"
        )
        .selectExpr(
            "fingerprint",
            "table_no",
            "xxhash64(table_no, fingerprint & mask) AS bucket",
        )
    )
    bucket_sizes = build_lookup_table(
        entries, "bucket", count("*").alias("crowd")
    ).where("crowd > 1")
    # Force a sort-merge join: the planner ignores the rows added by explode and would broadcast all the tables.
    candidates = Workspace(fingerprints.sparkSession, "simhash").save(
        entries.join(bucket_sizes.hint("merge"), "bucket").withColumn(
            "parts", expr(f"ceil(crowd / {TILE_ROWS})")
        )
    )

    def build_join_side(alias: str, salt_column: str, replica_column: str) -> DataFrame:
        return candidates.selectExpr(
            "table_no",
            "bucket",
            f"fingerprint AS {alias}",
            f"pmod(xxhash64(fingerprint), parts) AS {salt_column}",
            f"explode(sequence(0L, parts - 1)) AS {replica_column}",
        )

    first_match_cases = " ".join(
        f"WHEN (low ^ high) & {mask} = 0 THEN {i}" for i, mask in enumerate(masks)
    )
    return (
        build_join_side("low", "row", "col")
        .join(
            build_join_side("high", "col", "row").hint("merge"),
            ["table_no", "bucket", "row", "col"],
        )
        .where(
            f"low < high AND bit_count(low ^ high) <= {radius} AND table_no = CASE {first_match_cases} END"
        )
        .selectExpr("low", "high", "bit_count(low ^ high) AS distance")
    )


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within Hamming distance ``radius``.

    The count is 0 for a null fingerprint, and an existing ``n_near`` column is replaced. The input is
    read several times, so it should be materialized.
    """
    fingerprint_counts = build_lookup_table(
        fingerprints.select("fingerprint"), "fingerprint", count("*").alias("copies")
    )
    neighbours = (
        find_near_duplicate_pairs(fingerprints, radius, blocks)
        .selectExpr("stack(2, low, high, high, low) AS (own, fingerprint)")
        .join(fingerprint_counts.hint("merge"), "fingerprint")
        .selectExpr("own AS fingerprint", "copies")
        .union(fingerprint_counts.selectExpr("fingerprint", "copies - 1"))
    )
    neighbour_counts = build_lookup_table(
        neighbours, "fingerprint", F.sum("copies").alias("n_near")
    )
    return (
        fingerprints.drop("n_near")
        .join(neighbour_counts.hint("merge"), "fingerprint", "left")
        .fillna({"n_near": 0})
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the key bitmask of each table as a signed 64-bit integer."""
    block_masks = [
        (1 << BITS * (i + 1) // blocks) - (1 << BITS * i // blocks)
        for i in range(blocks)
    ]
    unsigned_masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> BITS - 1 << BITS) for mask in unsigned_masks]
