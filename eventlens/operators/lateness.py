"""Reconstruct streaming watermarks and late data from a feed's recorded arrival order.

Arrival order is global across all keys. Rows without an event time are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from eventlens.functions.clock import MILLISECOND
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.ordered import OrderedGroups, max_before
from eventlens.operators.windows import Sliding, with_window_end


def with_ascending_watermark(
    df: DataFrame,
    time_col: str,
    order_by: Sequence[str],
    delay: timedelta = MILLISECOND,
) -> DataFrame:
    """Add the watermark state at the time each row arrived.

    ``latest_seen`` is the maximum ``time_col`` among earlier rows, ``watermark`` is that minus ``delay``,
    and ``out_of_order`` flags rows whose event time is before ``latest_seen``.
    """
    timestamped = df.where(f"{time_col} IS NOT NULL")
    scanned = OrderedGroups(timestamped, [], order_by).scan(
        timestamped, latest_seen=max_before(time_col)
    )
    return scanned.select(
        *df.columns,
        "latest_seen",
        (col("latest_seen") - delay).alias("watermark"),
        expr(f"coalesce({time_col} < latest_seen, false) AS out_of_order"),
    )


def mark_late(
    df: DataFrame, time_col: str, window: Sliding, order_by: Sequence[str]
) -> DataFrame:
    """Explode each row into its windows, adding ``window_end``, ``closer`` and ``is_late``.

    A window is closed by the first row to arrive with an event time at or after its end. ``closer`` is
    a struct of that row's ``order_by`` columns, and a row is late if it arrived after that row.

    To avoid sorting the feed, it is aggregated to the first arrival per pane. A window's ``closer``
    is the earliest of those among the panes that start at or after the window's end.
    """
    arrival_order = f"struct({', '.join(order_by)})"
    first_arrivals = df.groupBy(window.pane_of(time_col)).agg(
        expr(f"min({arrival_order}) AS opener")
    )
    # Each pane emits a candidate to close the window ending at its start, and a null for each window containing it.
    candidates = first_arrivals.selectExpr(
        "*", f"explode(sequence(0, {window.panes})) AS slides"
    ).select(
        (col("window.start") + col("slides") * window.slide).alias("window_end"),
        expr("if(slides = 0, opener, NULL) AS opener"),
    )
    # The row count scales with the slides of event time, so the unpartitioned window stays small.
    closing_events = candidates.selectExpr(
        "window_end", "min(opener) OVER (ORDER BY window_end DESC) AS closer"
    ).distinct()
    return (
        with_window_end(df, time_col, window)
        .join(broadcast_if_small(closing_events), "window_end")
        .withColumn("is_late", expr(f"coalesce(closer < {arrival_order}, false)"))
    )


def drop_late(
    df: DataFrame, time_col: str, window: Sliding, order_by: Sequence[str]
) -> DataFrame:
    """Explode each row into the windows still open when it arrived, adding ``window_end``."""
    return (
        mark_late(df, time_col, window, order_by)
        .where("NOT is_late")
        .drop("closer", "is_late")
    )
