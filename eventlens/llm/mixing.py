"""Resample sources to target weights with systematic sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from eventlens.folders import Workspace
from eventlens.llm.documents import WORD_PATTERN, content_hash, join_decisions
from eventlens.operators.ordered import OrderedGroups, sum_before
from eventlens.session import shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for fractional copy counts, so that their sums do not depend on partitioning.
COPY = 1 << 24
# Heavily upsampled rows are exploded in batches of this size to spread the work across tasks.
COPIES_PER_LOT = 10_000


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    _validate_weights(*weights.values(), default_weight)
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""
    _validate_weights(*weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", isnull("source"))
        ranked_sources = OrderedGroups(sources, [], ["unnamed", "source"]).scan(
            sources, rank=sum_before("1")
        )
        weight_index = expr(f"int(rank % {len(weights)})")
        return ranked_sources.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The word budget, ``total_share`` times the corpus word count, is allocated to sources by weight. Each
    source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others, up to their caps.

    Each document has an expected copy count of ``target / source_size``. Within a source, these counts form
    a cumulative sum starting at one random offset, and a document is sampled once per integer its interval
    crosses. The sum is ordered by size, so a source deviates from its target by less than its largest
    document. Skewed sources are split into segments and summed in parallel.

    Returns ``doc_id, content, source, size, source_size, target, copies`` for each row, with sizes in
    words. The result is deterministic for a given ``seed``. Null sources form one source, null texts have
    size 0, and a source with no words is never sampled. Duplicate rows and rows with a null id each count
    as a document. Ties in size are broken by a hash. Other columns are ignored.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs must not be negative")
    workspace = Workspace(docs.sparkSession, "mix")
    doc_sizes = workspace.save(
        docs.select(
            expr("bigint(doc_id) AS doc_id"),
            content_hash("source", "text").alias("content"),
            "source",
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    ).withColumn("draw", xxhash64(lit(seed), "doc_id", "content"))
    sources = workspace.save(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = workspace.save(
        weights(sources).select("source", "source_size", "weight"), replacing=sources
    )
    targets = _compute_source_targets(
        sources, total_share, max_epochs
    ).withColumnRenamed("source", "targeted")

    expected_copies = (
        doc_sizes.join(targets, expr("source <=> targeted"))
        .withColumn(
            "expected",
            expr(
                f"bigint(round(coalesce(try_divide(target, source_size), 0) * {COPY}))"
            ),
        )
        .withColumn("offset", pmod(xxhash64(lit(seed), "source"), lit(COPY)))
    )
    # The integer part yields the same number of copies at any offset, so only fractional parts need summing.
    prefix_sums = OrderedGroups(doc_sizes, ["source"], ["size", "draw", "row"]).scan(
        expected_copies, before=sum_before(f"expected % {COPY}")
    )
    copies_expr = f"((offset + before) % {COPY} + expected) div {COPY}"
    return prefix_sums.selectExpr(
        "doc_id",
        "content",
        "source",
        "size",
        "source_size",
        "target",
        f"{copies_expr} AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` replicated unchanged according to :func:`plan_mix`.

    Copy counts are summed across rows with the same id, source and text, and one of those rows is replicated.
    """
    plan = plan_mix(docs, weights, total_share, max_epochs, seed).where("copies > 0")
    counts = Workspace(docs.sparkSession, "mix").save(
        plan.groupBy("doc_id", "content").agg(F.sum("copies").alias("n"))
    )
    sampled_docs = join_decisions(docs, content_hash("source", "text"), counts).select(
        "doc", "n"
    )
    if not counts.where(f"n > {COPIES_PER_LOT}").isEmpty():
        copy_batches = (
            sampled_docs.where(f"n > {COPIES_PER_LOT}")
            .withColumn(
                "done", expr(f"explode(sequence(0L, n - 1, {COPIES_PER_LOT}L))")
            )
            .repartition(shuffle_partitions(docs.sparkSession), "n", "done")
            .selectExpr("doc", f"least(n - done, {COPIES_PER_LOT})")
        )
        sampled_docs = sampled_docs.where(f"n <= {COPIES_PER_LOT}").union(copy_batches)
    return sampled_docs.selectExpr("doc", "explode(sequence(1, n))").select("doc.*")


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling and return ``source, source_size, target``.

    Increases the words per unit of weight until no additional source reaches its epoch cap.
    """
    weight = col("weight")
    max_words = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * total_share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source",
                "source_size",
                least(max_words, weight * level).alias("target"),
            )
        level = next_level


def _validate_weights(*weights: float) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none below zero")
