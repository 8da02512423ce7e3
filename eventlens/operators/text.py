"""Tokenize lines of text into words or bigrams. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from eventlens.functions.text import ASCII_WORD_PATTERN, extract_words


def tokenize(
    lines: DataFrame, text_col: str = "line", pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    """Replace ``text_col`` with one row per ``word`` and its 1-based position ``pos``."""
    other_cols = [column for column in lines.columns if column != text_col]
    tokens = lines.select(
        *other_cols, posexplode(extract_words(text_col, pattern)).alias("pos", "word")
    )
    return tokens.selectExpr(*other_cols, "pos + 1L AS pos", "word")


def explode_bigrams(
    lines: DataFrame, text_col: str = "line", pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    """Replace ``text_col`` with one row per bigram, in the ``phrase`` column."""
    other_cols = [column for column in lines.columns if column != text_col]
    word_arrays = lines.select(
        *other_cols, extract_words(text_col, pattern).alias("_words")
    )
    # With a plain posexplode, Spark would infer a filter that tokenizes the text a second time.
    tokens = word_arrays.selectExpr(
        "*", "posexplode_outer(_words) AS (_i, _word)"
    ).where("_i > 0")
    return tokens.selectExpr(
        *other_cols, "concat(_words[_i - 1], ' ', _word) AS phrase"
    )
