"""Token counts and token ids for full texts, identical to the output of the tokenizer's own library.

Texts reach Python in Arrow batches of roughly equal byte size. They are then split at boundaries
that no token can cross, so a long text is never tokenized in a single call and a repeated segment,
which most words are, is encoded once per worker.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventlens.llm.arrays import RaggedArray, slice_by_bytes, slice_by_size
from eventlens.llm.vocabularies import VOCABULARY_CLASSES, split_segments
from eventlens.llm.workers import make_text_udf

# Slightly larger than Spark's Arrow batches, so that each is not split into a large batch and a tiny one.
BATCH_BYTES = 5 << 20
# The tokenizer needs a few hundred bytes of memory per input byte.
ENCODE_CALL_BYTES = 1 << 12
# A worker clears its cache once it exceeds this much text, which takes about 70 MB including token ids.
MAX_REMEMBERED_BYTES = 1 << 24


def count_tokens(
    docs: DataFrame, vocabulary: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's ``text``, without a shuffle.

    ``vocabulary`` is the path of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, which
    only needs to exist on the driver. No special tokens are added, and nothing is truncated or
    padded. Only the counts are returned to the JVM.

    A null or empty text counts as 0. All rows, including duplicates, and all other columns are
    preserved; existing ``n_bytes`` and ``n_tokens`` columns are replaced. A segment without whitespace
    is encoded in a single call, regardless of its length.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(get_encoder().count(texts)),
        "bigint",
        batch_bytes,
    )
    return docs.withColumns(
        {
            "n_bytes": expr("bigint(coalesce(octet_length(text), 0))"),
            "n_tokens": count_udf("text"),
        }
    )


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_encoder(spark: SparkSession, vocabulary: str) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's encoder."""
    suffix = Path(vocabulary).suffix
    if suffix not in VOCABULARY_CLASSES:
        raise ValueError(f"Expected a .json or .model vocabulary, not {vocabulary}")
    content = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())
    return lambda: _get_worker_encoder(suffix, content.value)


class Encoder:
    """A tokenizer for text columns that caches the token ids of previously seen segments."""

    def __init__(self, suffix: str, content: bytes) -> None:
        self._vocabulary = VOCABULARY_CLASSES[suffix](content)
        self.splits = self._vocabulary.takes_segments
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, text_offsets = self._segments(texts)
        token_counts = [ids.sizes[indices] for ids, indices in self._encoded(segments)]
        return _segment_sums(token_counts, text_offsets)

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        segments, text_offsets = self._segments(texts)
        batches = [ids.take(indices) for ids, indices in self._encoded(segments)]
        values = np.concatenate(
            [np.empty(0, np.uint32), *(batch.values for batch in batches)]
        )
        return RaggedArray.of_sizes(
            values, _segment_sums([batch.sizes for batch in batches], text_offsets)
        )

    def _segments(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the segments of all texts and each text's offset into them."""
        text_bytes = RaggedArray.of_bytes(texts)
        if not self.splits:
            return text_bytes, np.arange(len(text_bytes) + 1)
        segments = split_segments(text_bytes)
        return segments, np.searchsorted(segments.offsets, text_bytes.offsets)

    def _encoded(
        self, segments: RaggedArray
    ) -> Iterator[tuple[RaggedArray, np.ndarray]]:
        """Yield, per batch, the token ids of the distinct segments and each segment's dictionary index."""
        column = segments.to_binary()
        for batch_slice in slice_by_size(segments.sizes, BATCH_BYTES):
            dictionary_array = column[batch_slice].dictionary_encode()
            yield self._look_up(
                dictionary_array.dictionary
            ), dictionary_array.indices.to_numpy()

    def _look_up(self, distinct_segments: pa.Array) -> RaggedArray:
        segment_indices = (
            pc.index_in(self._known, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices[segment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_segments.take(misses))
        ids = self._ids.take(cache_indices)
        if self._known.total_values_length > MAX_REMEMBERED_BYTES:
            self._forget()
        return ids

    def _learn(self, segments: pa.Array) -> None:
        ids, token_counts = array("I"), array("q")
        for batch_slice in slice_by_bytes(segments, ENCODE_CALL_BYTES):
            texts = [
                text.decode("utf-8", "replace")
                for text in segments[batch_slice].to_numpy(zero_copy_only=False)
            ]
            encoded = self._vocabulary.encode(texts)
            ids.extend(chain.from_iterable(encoded))
            token_counts.extend(map(len, encoded))
        end_offsets = len(self._ids.values) + np.cumsum(token_counts)
        self._ids = RaggedArray(
            np.append(self._ids.values, ids), np.append(self._ids.offsets, end_offsets)
        )
        self._known = pa.concat_arrays([self._known, segments])

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.binary()), RaggedArray.of_sizes(
            np.empty(0, np.uint32), []
        )


def _segment_sums(batches: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(np.concatenate([[0], *batches]))[offsets])


@lru_cache(maxsize=1)
def _get_worker_encoder(suffix: str, content: bytes) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(suffix, content)
