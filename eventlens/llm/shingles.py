"""Compute sets of hashed word shingles for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlens.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    read_ints_at_each_byte,
    concat_ranges,
    run_start_mask,
    mix_hash_bits,
)

# Longer words are rare enough to be hashed individually.
MAX_SHORT_WORD_BYTES = 32

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, in ascending order.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle; a null text or one without words yields none.
    """
    word_hashes = _hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))
    # Zero-pad each text so that a short text still fills one shingle.
    text_starts = word_hashes.offsets[:-1] + width * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + width * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(text_starts, word_hashes.sizes)] = word_hashes.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - width]

    shingle_counts = np.where(
        word_hashes.sizes > 0, np.maximum(word_hashes.sizes - width + 1, 1), 0
    )
    shingles = RaggedArray.of_sizes(
        mix_hash_bits(hashes[concat_ranges(text_starts, shingle_counts)]).view(
            np.int64
        ),
        shingle_counts,
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
    return shingles.where(is_first_occurrence)


def _hash_words(texts: RaggedArray) -> RaggedArray:
    content = texts.values
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunks = read_ints_at_each_byte(content, "<u8")
    hashes = mix_hash_bits(
        chunks[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)
    for offset in range(8, MAX_SHORT_WORD_BYTES, 8):
        longer_words = np.flatnonzero(sizes > offset)
        next_chunks = chunks[starts[longer_words] + offset] & _BYTE_PREFIX_MASKS.take(
            sizes[longer_words] - offset, mode="clip"
        )
        hashes[longer_words] = mix_hash_bits(
            hashes[longer_words] * GOLDEN_RATIO_64 ^ next_chunks
        )
    for i in np.flatnonzero(sizes > MAX_SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(content[starts[i] : starts[i] + sizes[i]])
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))
