"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes only need to be sorted on their first ``width`` bytes: those that still compare equal
are exactly the duplicate windows. The first radix digit is a window's *anchor* (see
:func:`~eventlens.llm.suffixes.split_into_anchor_runs`), and that pass is a Spark shuffle. Unlike a leading
byte, an anchor distributes suffixes evenly and lets dozens of adjacent windows share one row.

1. Count the runs per anchor. A single-run bucket is already sorted, so its bytes are never shuffled.
2. Extract the other runs as segments and deduplicate them, keeping the earliest occurrence.
3. Repartition buckets too large for one task by a longer anchor, and finally by the whole window.
4. Sort each bucket byte by byte and emit the first occurrence of each window.
5. Treat all other windows in a document's segments as duplicates and remove their bytes.

Hashes are only used for partitioning. Equality is always checked on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct

from eventlens.folders import Workspace
from eventlens.llm.arrays import RaggedArray, slice_by_size, run_start_mask
from eventlens.llm.documents import content_hash
from eventlens.llm.suffixes import (
    AnchorRuns,
    split_into_anchor_runs,
    first_occurrence_mask,
)
from eventlens.llm.workers import BATCH_BYTES, map_batches
from eventlens.operators.joins import build_lookup_table
from eventlens.session import shuffle_partitions

# A bucket is split if it exceeds the average segment count per shuffle partition, clamped to these bounds.
MIN_HOT_SEGMENTS = 1_000
MAX_BUCKET_SEGMENTS = 20_000

# Composite key that identifies a document and defines the corpus sort order.
DOCUMENT_KEY = ["rank", "content"]
SEGMENTS_SCHEMA = "anchor BIGINT, bytes BINARY, rank BIGINT, content BIGINT, start BIGINT, windows BIGINT"
WINDOW_RANGES_SCHEMA = "rank BIGINT, content BIGINT, start BIGINT, windows BIGINT"


def remove_duplicate_substrings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, including overlaps.
    Windows never cross documents and are matched against the original input. Returns ``doc_id, n_bytes,
    spans, kept`` for each row: ``spans`` lists the maximal removed ranges as ``start, end`` (end exclusive),
    and ``kept`` holds the remaining bytes. It is binary because a removal may split a multibyte character.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id and text count as
    one document and get the same result. Different texts with the same id are ordered by a hash, and null ids
    sort last. Other columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be positive")
    gram_sizes = sorted({max(1, width * 8 // 25), max(1, width * 4 // 5), width})
    workspace = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr(f"coalesce(bigint(doc_id), {2**63 - 1}) AS rank"),
        content_hash("text").alias("content"),
        "text",
    )
    unique_runs = workspace.save(_find_unique_anchor_runs(texts, width, gram_sizes[0]))
    texts_with_runs = texts.join(unique_runs, DOCUMENT_KEY, "left").selectExpr(
        *DOCUMENT_KEY, "text", "coalesce(lone, array()) AS lone"
    )
    segments = workspace.save(
        map_batches(
            texts_with_runs,
            partial(_segment_texts, width=width, gram=gram_sizes[0]),
            SEGMENTS_SCHEMA,
            sized_by="text",
        )
    )
    first_occurrences = (
        _split_large_buckets(segments, width, gram_sizes[1:], workspace)
        .repartition("anchor")
        .sortWithinPartitions("anchor", *DOCUMENT_KEY, "start")
        .mapInArrow(
            lambda batches: (
                _find_first_occurrence_ranges(batch, width)
                for batch in _rebatch_by_bucket(batches)
            ),
            WINDOW_RANGES_SCHEMA,
        )
    )
    window_ranges = workspace.finish(
        segments.select(*first_occurrences.columns, lit(1).alias("sign"))
        .union(first_occurrences.withColumn("sign", lit(-1)))
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("flatten(collect_set(array(start, windows, sign))) AS stretches"))
    )
    texts_with_ranges = texts.join(window_ranges, DOCUMENT_KEY, "left").selectExpr(
        "doc_id", "text", "coalesce(stretches, array()) AS stretches"
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    return map_batches(
        texts_with_ranges,
        partial(_remove_duplicate_spans, width=width),
        schema,
        sized_by="text",
    )


def _find_unique_anchor_runs(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Find runs with a globally unique anchor and collect their start offsets per document as ``lone``."""

    def extract_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        content = RaggedArray.of_bytes(batch["text"])
        runs = split_into_anchor_runs(content, width, gram)
        offsets = np.searchsorted(runs.text, np.arange(len(content) + 1))
        starts = (runs.start - content.offsets[runs.text]).astype(np.int32)
        runs_by_doc = RaggedArray(
            pa.StructArray.from_arrays([runs.anchor, starts], ["anchor", "start"]),
            offsets,
        )
        return batch.select(DOCUMENT_KEY).append_column("runs", runs_by_doc.to_lists())

    schema = (
        "rank BIGINT, content BIGINT, runs ARRAY<STRUCT<anchor: BIGINT, start: INT>>"
    )
    return (
        map_batches(texts, extract_anchors, schema, sized_by="text")
        .selectExpr(*DOCUMENT_KEY, "inline(runs)")
        .groupBy("anchor")
        .agg(
            count("*").alias("runs"),
            *(F.min(name).alias(name) for name in [*DOCUMENT_KEY, "start"]),
        )
        .where("runs = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("start").alias("lone"))
    )


def _segment_texts(batch: pa.RecordBatch, width: int, gram: int) -> pa.RecordBatch:
    """Extract segments for the runs that may contain duplicate windows."""
    content = RaggedArray.of_bytes(batch["text"])
    unique_starts = RaggedArray.of_lists(batch["lone"])
    runs = split_into_anchor_runs(content, width, gram)
    is_unique_start = np.zeros(len(content.values), bool)
    is_unique_start[content.offsets[unique_starts.owners] + unique_starts.values] = True
    candidate_runs = runs.where(runs.periodic | ~is_unique_start[runs.start])
    return _segments(
        batch, content, candidate_runs, np.zeros(len(batch), np.int64), width
    )


def _refine_segments(batch: pa.RecordBatch, width: int, gram: int) -> pa.RecordBatch:
    """Regroup the same windows into shorter segments using a longer anchor."""
    content = RaggedArray.of_bytes(batch["bytes"])
    return _segments(
        batch,
        content,
        split_into_anchor_runs(content, width, gram),
        batch["start"].to_numpy(),
        width,
    )


def _segments(
    batch: pa.RecordBatch,
    content: RaggedArray,
    runs: AnchorRuns,
    base_offsets: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    buffer = content.values.tobytes()
    ends = runs.start + runs.windows + width - 1
    segment_bytes = [
        buffer[start:end] for start, end in zip(runs.start.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "anchor": runs.anchor,
            "bytes": pa.array(segment_bytes, pa.binary()),
            **{name: batch[name].take(runs.text) for name in DOCUMENT_KEY},
            "start": base_offsets[runs.text] + runs.start - content.offsets[runs.text],
            "windows": runs.windows,
        }
    )


def _split_large_buckets(
    segments: DataFrame, width: int, gram_sizes: list[int], workspace: Workspace
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split oversized buckets by progressively longer anchors.

    The last gram size is the full window, so each bucket holds one window and deduplication removes its copies.
    """
    small_bucket_dfs, max_segments = [], None
    for gram in gram_sizes:
        distinct_segments = workspace.save(_deduplicate_segments(segments))
        if max_segments is None:
            avg_partition_size = distinct_segments.count() // shuffle_partitions(
                segments.sparkSession
            )
            max_segments = min(
                max(avg_partition_size, MIN_HOT_SEGMENTS), MAX_BUCKET_SEGMENTS
            )
        hot_keys = workspace.save(
            build_lookup_table(
                distinct_segments, "anchor", count("*").alias("n")
            ).where(f"n > {max_segments}")
        )
        if hot_keys.isEmpty():
            break
        small_bucket_dfs.append(distinct_segments.join(hot_keys, "anchor", "left_anti"))
        skewed_segments = distinct_segments.join(
            hot_keys, "anchor", "left_semi"
        ).repartition(*DOCUMENT_KEY, "start")
        segments = map_batches(
            skewed_segments,
            partial(_refine_segments, width=width, gram=gram),
            SEGMENTS_SCHEMA,
            "bytes",
        )
    else:
        distinct_segments = _deduplicate_segments(segments)
    return reduce(DataFrame.unionByName, small_bucket_dfs, distinct_segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_position = F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("anchor", "bytes", "place.*")
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        for bucket_slice in slice_by_size(
            np.diff(RaggedArray.of_bytes(batch["bytes"]).offsets[bounds]), BATCH_BYTES
        ):
            yield batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]]
        pending = [batch[bounds[-1] :]]
    yield from pending


def _find_first_occurrence_ranges(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the ranges of consecutive windows that are first occurrences."""
    segments = RaggedArray.of_bytes(batch["bytes"])
    is_first = first_occurrence_mask(segments, batch["anchor"].to_numpy(), width)
    windows = RaggedArray.of_sizes(is_first, segments.sizes - width + 1)
    is_range_start = run_start_mask(is_first)
    is_range_start[windows.offsets[:-1]] = True
    starts = np.flatnonzero(is_range_start)
    sizes = np.diff(starts, append=len(is_first))[is_first[starts]]
    starts = starts[is_first[starts]]
    row_idx = np.searchsorted(windows.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
            "start": batch["start"].to_numpy()[row_idx]
            + starts
            - windows.offsets[row_idx],
            "windows": sizes,
        }
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    content = RaggedArray.of_bytes(batch["text"])
    spans = []
    deduplicated_texts = []
    for text, window_ranges in zip(content, RaggedArray.of_lists(batch["stretches"])):
        bounds = (
            _duplicate_span_bounds(*window_ranges.reshape(-1, 3).T, width)
            if len(window_ranges)
            else []
        )
        spans.append(list(zip(bounds[::2], bounds[1::2])))
        keep_bounds = [0, *bounds, len(text)]
        deduplicated_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
            )
        )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": content.sizes,
            "spans": pa.array(spans, pa.list_(span_type)),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )


def _duplicate_span_bounds(
    starts: np.ndarray, windows: np.ndarray, signs: np.ndarray, width: int
) -> list[int]:
    """Return the merged byte ranges of duplicate windows as a flat ``[start, end, ...]`` list.

    A window is a duplicate if it is in a candidate range (sign +1) but not a first-occurrence range (sign -1).
    """
    positions = np.concatenate([starts, starts + windows])
    order = np.argsort(positions)
    positions = positions[order]
    depth = np.cumsum(np.concatenate([signs, -signs])[order])
    duplicate_idx = np.flatnonzero((depth[:-1] > 0) & (positions[1:] > positions[:-1]))
    bounds: list[int] = []
    for start, end in zip(
        positions[duplicate_idx].tolist(),
        (positions[duplicate_idx + 1] + width - 1).tolist(),
    ):
        if bounds and start <= bounds[-1]:
            bounds[-1] = end
        else:
            bounds += [start, end]
    return bounds
