"""A five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--tokens]

Each stage takes the session, the previous stage's output, and the data directory. Its result is
checkpointed to shared storage, so losing an executor recomputes at most one stage. All stages
except the last preserve their input columns. See each operator for how it handles nulls, empty
text, duplicate rows and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import Workspace
from eventlens.llm.jaccard import drop_near_duplicates
from eventlens.llm.language import filter_by_language, train_language_model
from eventlens.llm.mixing import mix_sources
from eventlens.llm.queries import (
    MIX_CONFIG,
    packing_layout,
    read_documents,
    training_sequences,
)
from eventlens.llm.secret_scan import build_corpus_scanner, redact_secrets
from eventlens.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the training labels."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for the redacted documents."""
    return redact_secrets(docs, build_corpus_scanner(docs), length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id."""
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including those of upsampled copies, a position in a sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table in ``sf_dir`` and return the last stage's output."""
    workspace = Workspace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = workspace.save(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--tokens",
        action="store_true",
        help="write the sequences' token ids, not their layout",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = (
        training_sequences(run_pipeline(spark, args.data_dir, STAGES[:-1]))
        if args.tokens
        else run_pipeline(spark, args.data_dir)
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
