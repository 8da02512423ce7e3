"""Tests that source mixing meets its targets, samples documents at the expected rates and is deterministic."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from eventlens.llm import queries
from eventlens.llm.mixing import cycled_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    generate_text,
    stored_rows,
)
from tests.test_plans import get_query_plan


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistribute_capped_shares(sizes, weights, total_share, max_epochs):
    """Return per-source targets capped at ``max_epochs``, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_standard_mix(plan, rows):
    """Check ``plan`` against the standard mix of ``rows``, given as ``(doc_id, text, lang, source)`` tuples."""
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], size(row[1])) for row in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in redistribute_capped_shares(sizes, weights, 1.5, 2).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_edge_case_rows():
    sources = ["hot", "hot", "hot", "Z", "é", "￿", "😀", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(seed, seed % 40) for seed in range(900)),
    ]
    rows = [(i, text, None, sources[i % 9]) for i, text in enumerate(texts)]
    return [
        *rows,
        *[rows[30]] * 50,
        (None, "no id", None, "tiny"),
        (5, None, None, "wordless"),
    ]


def test_edge_case_mix_meets_targets_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    plan = plan_mix(docs_df, **queries.MIX_CONFIG).collect()
    assert_standard_mix(plan, make_edge_case_rows())
    assert collect_row_counts(
        plan_mix(docs_df.repartition(7), **queries.MIX_CONFIG)
    ) == Counter(plan)
    assert collect_row_counts(
        plan_mix(docs_df, **queries.MIX_CONFIG, seed=1)
    ) != Counter(plan)


@pytest.mark.parametrize("lot", [7, 10_000])
def test_mix_emits_planned_copies_of_full_rows(spark, monkeypatch, lot):
    monkeypatch.setattr("eventlens.llm.mixing.COPIES_PER_LOT", lot)
    docs_df = make_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(docs_df, **queries.MIX_CONFIG)
    planned_copies = Counter()
    for row in plan_mix(docs_df, **queries.MIX_CONFIG).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert collect_row_counts(mixed_df, "doc_id", "source") == +planned_copies
    assert set(collect_row_counts(mixed_df)) <= set(collect_row_counts(docs_df))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed_df))


def test_texts_are_shuffled_once(spark, settings, recorded):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query_plan = get_query_plan(
        mix_sources(queries.read_documents(spark, recorded), **queries.MIX_CONFIG)
    )
    assert query_plan.count("Exchange") == 2


def test_unweighted_sources_are_excluded_even_when_others_are_exhausted(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b", None, "web"), (2, "c " * 98, None, "spam"), (3, "d", None, None)],
    )
    plan_df = plan_mix(
        docs_df, named_weights({"web": 1, None: 9}), total_share=1, max_epochs=3
    )
    assert collect_row_counts(plan_df, "doc_id", "target", "copies") == Counter(
        [(1, 6, 3), (2, 0, 0), (3, 3, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), cycled_weights(1)).isEmpty()


def test_query_meets_source_targets(spark, recorded_medium):
    plan = queries.source_mix(spark, recorded_medium).collect()
    assert_standard_mix(
        plan,
        stored_rows(recorded_medium, "documents", "doc_id", "text", "lang", "source"),
    )
    assert all(row.taken == row.size * row.copies for row in plan)
