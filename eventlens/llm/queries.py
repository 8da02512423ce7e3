"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from eventlens.llm.embedding_dedup import cluster_embeddings
from eventlens.llm.jaccard import jaccard_join
from eventlens.llm.language import identify_languages, train_language_model
from eventlens.llm.mixing import cycled_weights, plan_mix
from eventlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from eventlens.llm.repeats import remove_duplicate_substrings
from eventlens.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    build_corpus_scanner,
    scan_secrets,
)
from eventlens.llm.tokens import count_tokens, vocabulary_path

# Default mix: source weights cycle through 5, 2, 1, with a budget of 150% of all words and at most two epochs.
MIX_CONFIG = {"weights": cycled_weights(5, 2, 1), "total_share": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    clusters = jaccard_join(read_documents(spark, data_dir), width=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the default mix, with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir), **MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95 and flag the one to keep in each cluster."""
    return cluster_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.95
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a hash of those matches, and all spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")

    def format_spans(spans_expr: str) -> Column:
        return expr(
            f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    def count_findings(kind: str) -> Column:
        return expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")

    return scan_secrets(docs, build_corpus_scanner(docs)).select(
        "doc_id",
        *map(count_findings, RULES),
        sha2(
            format_spans(f"filter(spans, s -> s.kind != '{LEARNED_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_findings(LEARNED_KIND),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document chunk after packing."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, replacing each chunk's token ids with a CRC32 checksum."""
    chunks = (
        _chunk_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` as :func:`packing_layout` does, and return the sequences with their token ids."""
    return assemble_sequences(
        pack_chunks(_chunk_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and report each document's removal counts and output hash."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), width=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        vocabulary_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "crc32(string(doc_id)) % 4 <=> 2 AS held_out", "text", "lang"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_and_chunk(
        docs,
        vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
