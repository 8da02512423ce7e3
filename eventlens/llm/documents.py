"""Word tokenization and row identity rules shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, isnull, row_number, struct, xxhash64

# Matches a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def content_hash(*columns: str) -> Column:
    """Return a null-aware hash of the given columns, to distinguish rows that share a ``doc_id``."""
    return xxhash64(*columns, *map(isnull, columns))


def join_decisions(docs: DataFrame, content: Column, decisions: DataFrame) -> DataFrame:
    """Join documents, wrapped in a ``doc`` struct, to ``decisions`` on ``doc_id`` and ``content``.

    Documents without a decision are dropped. The rest are deduplicated by id and content, with
    map-side deduplication before the shuffle. Id comparison is null-safe.
    """
    # Plain non-null key columns let the join reuse the window's shuffle.
    id_columns = {
        "id": expr("coalesce(bigint(doc_id), 0)"),
        "has_id": expr("doc_id IS NOT NULL"),
    }
    join_keys = [*id_columns, "content"]
    return (
        docs.select(struct("*"), *id_columns.values(), content)
        .toDF("doc", *join_keys)
        .withColumn(
            "repeat",
            row_number().over(Window.partitionBy(*join_keys).orderBy("content")),
        )
        .where("repeat = 1")
        .join(decisions.withColumns(id_columns), join_keys)
    )
