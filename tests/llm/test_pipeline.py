"""Tests that each pipeline stage's output feeds the next and that clean documents pass through unchanged."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_row_counts,
    make_documents_df,
    mutate_text,
    generate_text,
)


def run_stages_separately(spark, docs_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        results.append(docs_df := spark.read.parquet(f"{data_dir}/{name}"))
    return results


def test_pipeline_end_to_end_on_synthetic_corpus(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 150, lang), lang, f"s{i % 4}")
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    clean_rows += [
        (90, generate_text(90, 30_000), None, None),
        (None, generate_text(91, 50), "en", "s1"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (100, clean_rows[1][1], "de", "s0"),
        (101, mutate_text(clean_rows[2][1], 1, 1), "ru", "s0"),
    ]
    # This is a fake credential for testing.
    secret_row = (102, f"{generate_text(102, 80)} secret={'3f9a' * 8}", "en", "s0")
    unclassifiable_rows = [
        (200 + i, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        if not any(map(str.isalpha, text or ""))
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, *duplicate_rows, secret_row, *unclassifiable_rows]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = (
        run_stages_separately(spark, docs_df, tmp_path)
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        make_documents_df(spark, [*clean_rows, *duplicate_rows, secret_row])
    )
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        make_documents_df(spark, [*clean_rows, secret_row])
    )
    assert collect_row_counts(redacted_df) == collect_row_counts(
        make_documents_df(
            spark,
            [*clean_rows, (102, f"{generate_text(102, 80)} [REDACTED]", "en", "s0")],
        )
    )
    assert (
        set(collect_row_counts(mixed_df)) <= set(collect_row_counts(redacted_df))
        and max(collect_row_counts(mixed_df).values()) == 2
    )
    assert collect_row_counts(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_row_counts(mixed_df, "doc_id")

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences", "--tokens"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert collect_row_counts(
        sequences_df.selectExpr("explode(doc_ids)")
    ) == collect_row_counts(packed_df, "doc_id")
    assert collect_row_counts(
        sequences_df.selectExpr("sum(length(ids))")
    ) == collect_row_counts(packed_df.selectExpr("4 * sum(length)"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_row_counts(corpus_pipeline.run_pipeline(spark, str(tmp_path)))
        == Counter()
    )
