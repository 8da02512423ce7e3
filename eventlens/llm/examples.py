"""Stratified sampling of a bounded number of training examples per label from a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def sample_per_label(
    df: DataFrame, label_col: str, value_col: str, sample_size: int, max_labels: int
) -> DataFrame:
    """Sample each label's distinct rows with the smallest hashes of ``value_col``, adding the hash as ``draw``.

    Oversamples to about 1.5 times ``sample_size`` rows per label (or all rows if there are fewer), so the
    caller can take exactly ``sample_size`` in hash order. The remaining rows are filtered out before the
    shuffle, however frequent their label. Null is treated as a regular label.

    Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    hashed = df.select(
        label_col, value_col, shiftrightunsigned(xxhash64(value_col), 1).alias("draw")
    )
    counts = (
        hashed.groupBy(label_col)
        .agg(approx_count_distinct("draw"))
        .limit(max_labels + 1)
        .collect()
    )
    if len(counts) > max_labels:
        raise ValueError(f"Cannot learn more than {max_labels} values of {label_col}")
    fractions = (
        when(col(label_col).eqNullSafe(label), (1.5 * sample_size + 30) / count)
        for label, count in counts
    )
    return hashed.where(
        col("draw") / float(2**63) < coalesce(*fractions, lit(0.0))
    ).distinct()
