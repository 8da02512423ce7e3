"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

:func:`tokenize_and_chunk` produces token chunks, :func:`pack_chunks` assigns each a sequence and offset,
and :func:`assemble_sequences` concatenates the token ids of each sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64
from pyspark.sql.types import StructType

from eventlens.folders import Workspace
from eventlens.llm.arrays import RaggedArray, concat_ranges
from eventlens.llm.tokens import BATCH_BYTES, broadcast_encoder
from eventlens.llm.workers import map_batches, distribute_library

CHUNKS_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# Packing shards independently wastes less than one sequence per shard.
CHUNKS_PER_SHARD = 8192


def tokenize_and_chunk(
    docs: DataFrame, vocab_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token ``end_id`` and split only if the result exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: ``piece`` is the zero-based chunk index, ``start`` is the
    chunk's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one chunk containing only ``end_id``. Each row is chunked independently,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, vocab_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = get_encoder().ids(batch["text"])
        ids_with_eos = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        chunk_counts = tokens.sizes // capacity + 1
        row_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        lengths = np.minimum(tokens.sizes[row_idx] + 1 - chunk_idx * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": lengths,
                "ids": RaggedArray.of_sizes(ids_with_eos, lengths).to_binary(),
            }
        )

    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        chunk_batch,
        CHUNKS_SCHEMA,
        "text",
        BATCH_BYTES,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Rows are hash-partitioned into shards of about ``shard_pieces`` rows, so each shard reflects the overall
    length distribution regardless of skew. Each shard is then packed by :func:`place`. Chunks within
    a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.

    Every row is assigned its own position, including duplicates; ties in length are broken by storage order.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns pass through. A null
    length is treated as 0, and a length above ``capacity`` raises ``ValueError``.
    """
    distribute_library(chunks.sparkSession)
    indexed_chunks = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece",
        "bigint(greatest(length, 0)) AS length",
        "monotonically_increasing_id() AS row",
    )
    materialized_chunks = Workspace(chunks.sparkSession, "pieces").save(indexed_chunks)
    num_chunks, max_length = materialized_chunks.selectExpr(
        "count(*)", "coalesce(max(length), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(f"A piece of {max_length} tokens does not fit into {capacity}")
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))
    schema = (
        StructType([materialized_chunks.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        materialized_chunks.withColumn("shard", pmod(xxhash64("row"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_make_shard_packer(capacity, num_shards), schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length`` and ``ids``, plus its chunks' ``doc_ids`` and ``offsets``."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack items and return their bin indices and offsets. ``lengths`` must be sorted ascending.

    A bin holds at most two items larger than a third of ``capacity``, so packing those is a matching
    problem: pairing the largest item with the largest one that still fits maximizes the number of pairs.
    The smaller items are then packed using best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    first_large = bisect_right(lengths, capacity // 3)
    unmatched = list(range(first_large, len(lengths)))
    open_bins: list[tuple[int, int]] = []
    while unmatched:
        item = unmatched.pop()
        bins[item], free_space = len(open_bins), capacity - lengths[item]
        if num_candidates := bisect_right(
            unmatched, free_space, key=lengths.__getitem__
        ):
            paired_item = unmatched.pop(num_candidates - 1)
            bins[paired_item], offsets[paired_item] = bins[item], lengths[item]
            free_space -= lengths[paired_item]
        open_bins.append((free_space, bins[item]))
    open_bins.sort()
    for item in reversed(range(first_large)):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        free_space, bins[item] = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(open_bins))
        )
        offsets[item] = capacity - free_space
        insort(open_bins, (free_space - lengths[item], bins[item]))
    return bins, offsets


def _make_shard_packer(capacity: int, num_shards: int):
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
        bins, offsets = place(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins, np.int64) * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    return pack_shard
