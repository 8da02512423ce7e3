"""Bucket and sort the suffixes of a batch of texts, truncated to a fixed window width."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from eventlens.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    read_ints_at_each_byte,
    concat_ranges,
    run_start_mask,
    mix_hash_bits,
)

# Windows are hashed in chunks that fit in the CPU cache.
STRETCH = 1 << 15
# Runs are limited to about this many windows, even in a text that repeats a single byte.
MAX_RUN_LENGTH = 256
# Each radix sort pass uses a 64-bit key: the current group id followed by this many bytes.
DIGIT_BYTES = 4


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within one text that share an anchor."""

    text: np.ndarray
    # Byte offset of the first window in the concatenated texts.
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor occurs more than once in the run, in which case it may contain duplicate windows.
    periodic: np.ndarray

    def where(self, keep: np.ndarray) -> AnchorRuns:
        """Return the runs selected by the ``keep`` mask."""
        return AnchorRuns(*(field[keep] for field in self))


def split_into_anchor_runs(texts: RaggedArray, width: int, gram: int) -> AnchorRuns:
    """Group all windows of ``width`` bytes into runs by anchor.

    A window's anchor is its minimizer: the smallest hash of its ``gram``-byte n-grams. It depends only
    on the window's content, so equal windows have equal anchors. Adjacent windows usually share an
    anchor, so a run can be shuffled as a single text segment.
    """
    eligible_texts = np.flatnonzero(texts.sizes >= width)
    if not len(eligible_texts):
        empty = np.empty(0, np.int64)
        return AnchorRuns(empty, empty, empty, empty, np.empty(0, bool))
    change_offsets, anchors = _find_anchor_changes(texts.values, width, gram)
    starts = np.sort(np.concatenate([change_offsets, texts.offsets[eligible_texts]]))
    starts = starts[run_start_mask(starts)]
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    text_ends = texts.offsets[text_indices + 1] - width + 1
    window_counts = (
        np.minimum(np.append(starts[1:], len(texts.values)), text_ends) - starts
    )
    has_windows = window_counts > 0
    starts = starts[has_windows]
    text_indices = text_indices[has_windows]
    window_counts = window_counts[has_windows]
    anchors = anchors[np.searchsorted(change_offsets, starts, "right") - 1]

    block_ids = (starts - texts.offsets[text_indices]) // MAX_RUN_LENGTH
    run_starts = np.flatnonzero(
        run_start_mask(anchors)
        | run_start_mask(text_indices)
        | run_start_mask(block_ids)
    )
    periodic = np.diff(run_starts, append=len(starts)) > 1
    return AnchorRuns(
        text_indices[run_starts],
        starts[run_starts],
        np.add.reduceat(window_counts, run_starts),
        anchors[run_starts],
        periodic,
    )


def first_occurrence_mask(
    segments: RaggedArray, buckets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask over all windows, in segment order, marking each one's first occurrence in its bucket.

    Uses a stable most-significant-digit radix sort of the suffixes, stopping at depth ``width``. Each
    pass splits the groups by their next digit and drops singleton groups. The remaining groups are
    exactly the duplicate windows, each starting with its earliest occurrence.
    """
    window_counts = segments.sizes - width + 1
    starts = concat_ranges(segments.offsets[:-1], window_counts)
    group_ids = np.repeat(
        np.cumsum(run_start_mask(buckets), dtype=np.uint64), window_counts
    )
    suffixes = starts
    digits = read_ints_at_each_byte(segments.values, f">u{DIGIT_BYTES}").astype(
        np.uint32
    )
    for depth in range(0, width, DIGIT_BYTES):
        excess_bytes = max(0, depth + DIGIT_BYTES - width)
        keys = group_ids << np.uint64(8 * DIGIT_BYTES) | digits[depth:][
            suffixes
        ] >> np.uint32(8 * excess_bytes)
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        has_duplicate = ~is_group_start
        has_duplicate[:-1] |= ~is_group_start[1:]
        suffixes = suffixes[order[has_duplicate]]
        group_ids = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
    is_first_occurrence = np.ones(len(segments.values), bool)
    is_first_occurrence[suffixes[~run_start_mask(group_ids)]] = False
    return is_first_occurrence[starts]


def _find_anchor_changes(
    content: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes position, and the new anchor hashes."""
    ngrams_per_window = width - gram + 1
    n_windows = len(content) - width + 1
    position_mask = np.uint64((1 << (STRETCH + ngrams_per_window).bit_length()) - 1)
    positions = np.arange(STRETCH + ngrams_per_window, dtype=np.uint64)
    change_offsets = []
    anchors = []
    previous_position = -1
    for start in range(0, n_windows, STRETCH):
        hashes = _hash_ngrams(content[start : start + STRETCH + width - 1], gram)
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], ngrams_per_window
        )
        chunk_changes = np.flatnonzero(run_start_mask(minimizers))
        anchor_positions = (minimizers[chunk_changes] & position_mask).view(np.int64)
        is_new = anchor_positions + start != previous_position
        change_offsets.append(chunk_changes[is_new] + start)
        anchors.append(hashes[anchor_positions[is_new]])
        previous_position = anchor_positions[-1] + start
    return np.concatenate(change_offsets), mix_hash_bits(np.concatenate(anchors)).view(
        np.int64
    )


def _hash_ngrams(content: np.ndarray, gram: int) -> np.ndarray:
    count = len(content) - gram + 1
    chunk_hashes = mix_hash_bits(
        read_ints_at_each_byte(content, "<u8") << np.uint64(8 * max(0, 8 - gram))
    )
    hashes = chunk_hashes[:count].copy()
    for offset in range(8, gram, 8):
        shift = min(offset, gram - 8)
        hashes *= GOLDEN_RATIO_64
        hashes += chunk_hashes[shift : shift + count]
    return hashes


def _sliding_minimum(values: np.ndarray, reach: int) -> np.ndarray:
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values
