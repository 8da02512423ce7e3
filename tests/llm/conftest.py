"""Shared fixtures for the corpus tests: tokenizer vocabularies and a comparison counter."""

import pytest

from eventlens.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def byte_bpe():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Provide a function that patches a similarity join module and returns an accumulator of pairs compared."""

    def track_comparisons(join_module):
        comparison_count = spark.sparkContext.accumulator(0)
        match_tile = join_module._match_tile

        def count_and_match_tile(left_rows, right_rows, **kwargs):
            comparison_count.add(len(left_rows) * len(right_rows))
            return match_tile(left_rows, right_rows, **kwargs)

        monkeypatch.setattr(join_module, "_match_tile", count_and_match_tile)
        return comparison_count

    return track_comparisons
