"""Word tokenization for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

# Matches a sequence of ASCII letters, digits and underscores.
ASCII_WORD_PATTERN = r"\w+"
# Matches a sequence of Unicode letters, marks, decimal digits and underscores.
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def extract_words(text: str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Extract the words from ``text`` in order, without normalizing case or spelling."""
    return regexp_extract_all(text, lit(pattern), 0)
