"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct byte n-grams shared by two texts across all lengths in ``ORDERS``,
normalised to 1 for identical sets (based on Ionescu, Popescu and Cahill, "Can characters reveal your
native language?", 2014). The Nyström method approximates each language's one-versus-rest regression
using a small set of landmark texts. Because the kernel is an inner product of binary presence vectors,
the landmarks and their coefficients reduce to a single weight matrix, and a batch of texts is scored
with one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from eventlens.folders import Workspace
from eventlens.llm.arrays import (
    GOLDEN_RATIO_64,
    MAX_CELLS,
    RaggedArray,
    slice_by_bytes,
    distinct,
    slice_by_size,
    read_ints_at_each_byte,
    overlaps,
)
from eventlens.llm.examples import sample_per_label
from eventlens.llm.workers import BATCH_BYTES, distribute_library, make_text_udf

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
ORDERS = (2, 3, 4)
# N-grams are hashed to this many bits, which limits the model size to 8 MB per language.
FEATURE_BITS = 20
MAX_LANGUAGES = 200
# Only examples up to this size can be landmarks, which limits the data collected to the driver.
MAX_LANDMARK_BYTES = 4096
# Each example is augmented with a random excerpt of up to this length to improve accuracy on short texts.
MAX_EXCERPT_CHARS = 120
TRAINING_TASKS = 8

# Lowercase ASCII letters and map all other ASCII characters to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_PADDING = b" " * (max(ORDERS) - 1)
_ORDER_MASKS = np.array([[(1 << 8 * order) - 1] for order in ORDERS], np.uint32)
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have a row per hashed n-gram in ``features`` and a column per language."""

    languages: Sequence[str]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the highest-scoring language and its score for each text."""
        has_letters = (
            pc.match_substring_regex(texts, LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and has_letters.any():
            outputs = self._outputs(ngram_sets(texts.filter(has_letters)))
            label_ids[has_letters], scores[has_letters] = outputs.argmax(
                axis=1
            ), outputs.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _outputs(self, ngrams: RaggedArray) -> np.ndarray:
        feature_indices = RaggedArray(self._columns[ngrams.values], ngrams.offsets)
        feature_indices = feature_indices.where(feature_indices.values >= 0)
        rows, outputs = feature_indices.owners, []
        for chunk in slice_by_size(
            np.full(len(ngrams), len(self.features)), MAX_CELLS // 16
        ):
            value_slice = slice(
                feature_indices.offsets[chunk.start],
                feature_indices.offsets[chunk.stop],
            )
            presence = np.zeros((chunk.stop - chunk.start, len(self.features)))
            presence[
                rows[value_slice] - chunk.start, feature_indices.values[value_slice]
            ] = 1
            outputs.append(presence @ self.weights)
        return np.concatenate(outputs) / np.sqrt(ngrams.sizes)[:, None]

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << FEATURE_BITS, -1, np.int32)
        columns[self.features] = np.arange(len(self.features))
        return columns


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` using at most ``max_examples`` distinct texts per language.

    Examples are sampled by hash from all rows, so row order and duplicates do not affect the model.
    Rows with a null language or no letters are skipped, and other columns are ignored.
    Returns an empty model if there are no valid training examples.
    """
    distribute_library(labelled_docs.sparkSession)
    workspace = Workspace(labelled_docs.sparkSession, "languages")
    examples = workspace.save(_sample_examples(labelled_docs, max_examples))
    languages = sorted(examples.select("lang").distinct().toArrow()["lang"].to_pylist())
    if not languages:
        return LanguageModel([], np.empty(0, np.uint32), np.empty((0, 0)))

    short_examples = examples.where(f"octet_length(text) <= {MAX_LANDMARK_BYTES}")
    landmark_rows = (
        _limit_per_language(short_examples, max(1, landmarks // len(languages)))
        .toArrow()
        .sort_by("draw")
    )
    landmark_sets = ngram_sets(landmark_rows["text"].combine_chunks())
    moments = _compute_moments(examples, landmark_sets, languages)
    workspace.free(examples)

    system = (
        moments[:, : len(landmark_sets)]
        + ridge * presence_kernel(landmark_sets, landmark_sets)
        + 1e-8 * np.eye(len(landmark_sets))
    )
    coefficients = (
        np.linalg.solve(system, moments[:, len(landmark_sets) :])
        / np.sqrt(landmark_sets.sizes)[:, None]
    )
    features = distinct(landmark_sets.values)
    weights = np.zeros((len(features), len(languages)))
    for ngrams, row in zip(landmark_sets, coefficients):
        weights[np.searchsorted(features, ngrams)] += row
    # Round weights to multiples of 2**-24 so that sums are exact and scores do not depend on batching.
    return LanguageModel(languages, features, np.round(weights * 2**24) / 2**24)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed independently from each row's full ``text`` without a shuffle.

    The score is the highest regression output, clipped to [0, 1]: near 1 for a typical text, lower for a
    very short or mixed-language one, and near 0 for an unknown script. Ties are broken by language name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    All rows are kept, including duplicates. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred STRING, score DOUBLE",
    )
    return (
        docs.drop("lang_pred", "score")
        .select(struct("*").alias("doc"), predict_udf("text").alias("prediction"))
        .select("doc.*", "prediction.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows classified as a ``wanted`` language (any by default) with at least ``min_score``.

    Texts with no letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(LETTER_PATTERN))
    is_allowed_language = col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    predictions = identify_languages(
        docs.select(struct("*").alias("original"), "text"), model
    )
    return predictions.where(is_allowed_language & (col("score") >= min_score)).select(
        "original.*"
    )


def presence_kernel(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the normalised presence kernel between two lists of n-gram sets."""
    return overlaps(left, right) / np.sqrt(np.outer(left.sizes, right.sizes))


def ngram_sets(texts: pa.Array) -> RaggedArray:
    """Return the sorted, distinct n-gram hashes of each text, after padding both ends with spaces."""
    sets = []
    for text in RaggedArray.of_bytes(texts):
        ngrams = read_ints_at_each_byte(
            np.frombuffer(
                b"".join([b" ", text, _PADDING]).translate(_CASE_FOLD_TABLE), np.uint8
            ),
            "<u4",
        )
        ngrams, unique_hashes = ngrams[: -len(_PADDING)], np.empty(0, np.uint32)
        for start in range(0, len(ngrams), BATCH_BYTES):
            hashes = (
                ngrams[start : start + BATCH_BYTES].copy() & _ORDER_MASKS
            ) * _HASH_MULTIPLIER
            unique_hashes = distinct(
                np.append(unique_hashes, hashes >> np.uint32(32 - FEATURE_BITS))
            )
        sets.append(unique_hashes)
    return RaggedArray.of_sizes(
        np.concatenate(sets), [len(unique_hashes) for unique_hashes in sets]
    )


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Return ``lang, text, draw`` for the texts with the smallest hashes per language, plus an excerpt of each."""
    valid = (
        labelled_docs.selectExpr("string(lang) AS lang", "text")
        .dropna()
        .where(col("text").rlike(LETTER_PATTERN))
    )
    sampled = sample_per_label(valid, "lang", "text", max_examples, MAX_LANGUAGES)
    excerpt_length = f"least(length(text), 8 + int(draw % {MAX_EXCERPT_CHARS - 7}))"
    excerpt = f"substring(text, 1 + int(pmod(xxhash64(draw), length(text) - {excerpt_length} + 1)), {excerpt_length})"
    return _limit_per_language(sampled, max_examples).selectExpr(
        "lang",
        f"stack(2, text, xxhash64(draw, 0), {excerpt}, xxhash64(draw, 1)) AS (text, draw)",
    )


def _limit_per_language(examples: DataFrame, max_rows: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        examples.withColumn("turn", row_number)
        .where(f"turn <= {max_rows}")
        .drop("turn")
    )


def _compute_moments(
    examples: DataFrame, landmark_sets: RaggedArray, languages: list[str]
) -> np.ndarray:
    """Compute ``K.T @ [K Y]`` for the example-by-landmark kernel matrix ``K`` and the one-hot targets ``Y``."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(landmark_sets)
    shape = (len(landmark_sets), len(landmark_sets) + len(languages))

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 4 * BATCH_BYTES):
                kernel = presence_kernel(
                    ngram_sets(batch["text"][chunk]), broadcast_landmarks.value
                )
                label_ids = pc.index_in(
                    batch["lang"][chunk], pa.array(languages)
                ).to_numpy()
                total += kernel.T @ np.hstack(
                    [kernel, np.eye(len(languages))[label_ids]]
                )
        yield pa.record_batch({"moments": [total.tobytes()]})

    partial_sums = (
        examples.repartition(TRAINING_TASKS)
        .mapInArrow(accumulate_moments, "moments BINARY")
        .collect()
    )
    return sum(np.frombuffer(row.moments).reshape(shape) for row in partial_sums)
