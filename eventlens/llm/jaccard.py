"""Near-duplicate detection using an exact Jaccard self-join on word shingles with adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
If each prefix is extended by ``level - 1`` shingles, they must share ``level`` of them. Each document
uses the level with the lowest estimated cost, and a pair is verified only if its prefix overlap
reaches the lower of its two levels (based on Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012).

1. Deduplicate documents with identical shingle sets into one node.
2. Prune nodes whose prefix is guaranteed to contain only shingles that occur nowhere else. In most
   corpora this removes the majority of nodes.
3. Sort the remaining nodes' shingles by exact frequency and choose their prefixes.
4. Group similar nodes into blocks of bounded size. Each node probes the blocks with enough prefix
   overlap, where candidate pairs are filtered and verified using matrix operations.
5. Merge the per-block results using connected components.

A large group of near-duplicates would make step 4 quadratic, so such groups are first identified as
connected *preclusters* (the ``clan`` column), whose members only probe blocks outside their precluster.
When links are counted, a precluster is restricted to the members that are close enough to its common
shingles to be guaranteed to form a clique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from eventlens.folders import Workspace
from eventlens.llm.arrays import RaggedArray, overlaps
from eventlens.llm.documents import content_hash, join_decisions
from eventlens.llm.links import (
    find_preclusters,
    assign_blocks,
    count_block_links,
    with_components,
)
from eventlens.llm.shingles import shingle_sets
from eventlens.llm.workers import map_batches
from eventlens.operators.joins import build_lookup_table
from eventlens.session import shuffle_partitions

MAX_PREFIX_LEVEL = 8
# Size limits for a block split from a larger group, and for the probe side of each tile.
MIN_BLOCK_NODES = 128
MAX_BLOCK_NODES = 2048
MAX_BLOCK_SHINGLES = 1_000_000
# Broadcast up to this many 8-byte join keys. Above this limit, the join shuffles the texts.
MAX_BROADCAST_KEYS = 4_000_000
# Safe as a sentinel because precluster ids are node ids, which are never negative.
NO_PRECLUSTER = -1


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id, content, n_shingles, component_id, n_links`` for each row: its id, text hash and
    shingle set size, the smallest id in its connected component, and the number of other rows it links to
    directly. No link is missed, and the threshold is inclusive. Shingles are defined by
    :func:`~eventlens.llm.shingles.shingle_sets` and compared by their 64-bit hashes. If ``count_links`` is
    false, ``n_links`` is omitted and the same components are found with fewer comparisons in large,
    loosely connected groups.

    Texts that are null or contain no words have no links, and long texts are never truncated.
    Duplicate rows count as separate documents and link to each other. Null ids are ignored when choosing
    ``component_id``, which is null only if the component has no non-null id. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    workspace = Workspace(docs.sparkSession, "jaccard")
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"), content_hash("text").alias("content"), "text"
    )

    sketches = workspace.save(
        _compute_shingles(texts, width, share=min(1, 2 * (1 - similarity))).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes = workspace.save(_group_identical_sets(sketches, similarity))
    doc_metadata = workspace.save(sketches.drop("shingles", "node"), replacing=sketches)

    candidates = nodes.where("may_link")
    candidate_keys = candidates.select("specimen")
    if candidate_keys.count() <= MAX_BROADCAST_KEYS:
        candidate_keys = broadcast(candidate_keys)
    candidate_texts = texts.join(
        candidate_keys, expr("xxhash64(doc_id, content) = specimen"), "left_semi"
    )
    candidate_sets = workspace.save(
        _compute_shingles(candidate_texts, width)
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
        .selectExpr("node", "copies", "n_shingles AS size", "shingles")
    )
    prefixed = workspace.save(
        _with_prefixes(candidate_sets, similarity), replacing=candidate_sets
    )
    components = with_components(
        nodes,
        _compute_link_counts(prefixed, similarity, count_links, workspace),
        workspace,
    )
    joined = workspace.finish(
        doc_metadata.join(components, "digest", "left").selectExpr(
            "doc_id",
            "content",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with different texts that tie for the smallest
    id, or whose component has only null ids, cannot be ranked and are all kept.
    """
    canonical = jaccard_join(docs, width, threshold, count_links=False).where(
        "doc_id <=> component_id"
    )
    canonical_keys = canonical.select("doc_id", "content").distinct()
    return join_decisions(docs, content_hash("text"), canonical_keys).select("doc.*")


def choose_prefix_level(frequencies: np.ndarray, size: int, least_overlap: int) -> int:
    """Return the required prefix overlap that minimises the estimated cost for a set.

    ``frequencies`` holds the frequencies of the set's shingles that also occur in other sets, in ascending
    order. A longer prefix scans more postings but prunes more candidates, since each must match ``level``
    postings. Verifying a candidate costs about ``size``.
    """
    base_prefix_end = len(frequencies) - least_overlap
    posting_counts = np.cumsum(frequencies[: base_prefix_end + MAX_PREFIX_LEVEL] - 1)[
        base_prefix_end:
    ]
    estimated_candidates = posting_counts / np.arange(1, len(posting_counts) + 1)
    return int(np.argmin(posting_counts + size * estimated_candidates)) + 1


def _compute_shingles(
    texts: DataFrame, width: int, share: Fraction | int = 1
) -> DataFrame:
    """Return each full shingle set's size and digest, and its shingles in the lowest ``share`` of the hash range."""
    max_hash = max(int(share * 2**64) - 1, 0) - 2**63

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], width)
        digests = [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_shingles": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": sets.where(sets.values <= max_hash).to_lists(),
            }
        )

    schema = "doc_id BIGINT, content BIGINT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
    return map_batches(texts, shingle_batch, schema, sized_by="text")


def _group_identical_sets(sketches: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one node per distinct shingle set, with ``may_link`` false if it cannot match any other node.

    A match must contain all but ``1 - similarity`` of a set, so a set can be pruned if a larger fraction of
    its shingles occur nowhere else. Counting a fixed hash range across all documents finds enough of these
    for a typical document at a fraction of the shuffle cost. Otherwise the node remains a candidate.
    """
    singleton_counts = (
        sketches.selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("frequency"))
        .where("frequency = 1")
        .groupBy("node")
        .agg(count("*").alias("lone"))
    )
    may_link = f"(size - coalesce(lone, 0)) * {similarity.denominator} >= size * {similarity.numerator}"
    return (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.min("n_shingles").alias("size"),
            F.min(xxhash64("doc_id", "content")).alias("specimen"),
        )
        .join(singleton_counts, "node", "left")
        .selectExpr(
            "digest",
            "node",
            "first_id",
            "copies",
            "specimen",
            f"{may_link} AS may_link",
        )
    )


def _with_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Sort each set's shared shingles by ascending frequency and add its probe and index prefix lengths.

    Shingles that occur once sort first and never match, so they are dropped and the prefixes shortened
    accordingly. In each pair, the larger set probes and the smaller is indexed. The index prefix is
    shorter because the overlap must cover a greater fraction of the smaller set.
    """
    postings = sets.selectExpr("node", "explode(shingles) AS shingle")
    frequencies = build_lookup_table(
        postings, "shingle", count("*").alias("frequency")
    ).where("frequency > 1")
    shared_shingles = (
        postings.join(frequencies, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(collect_list(struct("shingle", "frequency")).alias("shared"))
        .join(sets.drop("shingles"), "node")
        .where(
            f"size(shared) * {similarity.denominator}L >= size * {similarity.numerator}"
        )
        .selectExpr(
            "node",
            "copies",
            "size",
            "shared.shingle AS shingles",
            "shared.frequency AS frequencies",
        )
    )
    schema = """node BIGINT, copies BIGINT, size BIGINT, shingles ARRAY<BIGINT>,
        level BIGINT, probed BIGINT, indexed BIGINT, family BIGINT, kin BIGINT"""
    return map_batches(
        shared_shingles, partial(_choose_prefixes, similarity=similarity), schema
    )


def _choose_prefixes(batch: pa.RecordBatch, similarity: Fraction) -> pa.RecordBatch:
    sizes = batch["size"].to_numpy()
    shared_shingles = RaggedArray.of_lists(batch["shingles"])
    min_probe_overlap = _ceil_fraction(sizes, similarity)
    min_index_overlap = _ceil_fraction(sizes, 2 * similarity / (1 + similarity))
    sorted_shingles = []
    levels = []
    core_shingles = []
    for row, (shingles, frequencies) in enumerate(
        zip(shared_shingles, RaggedArray.of_lists(batch["frequencies"]))
    ):
        order = np.lexsort((shingles, frequencies))
        shingles = shingles[order]
        frequencies = frequencies[order]
        sorted_shingles.append(shingles)
        levels.append(
            choose_prefix_level(frequencies, sizes[row], min_probe_overlap[row])
        )
        # Excluding rare shingles (edits) and frequent ones (boilerplate), near-duplicates usually have the
        # same min and max shingle hash. These become the blocking keys `family` and `kin`.
        median_frequency = frequencies[len(frequencies) // 2]
        core_shingles.append(
            shingles[
                (2 * frequencies >= median_frequency)
                & (frequencies <= 2 * median_frequency)
            ]
        )
    return pa.record_batch(
        {
            "node": batch["node"],
            "copies": batch["copies"],
            "size": sizes,
            "shingles": RaggedArray(
                np.concatenate(sorted_shingles), shared_shingles.offsets
            ).to_lists(),
            "level": levels,
            "probed": shared_shingles.sizes - min_probe_overlap + levels,
            "indexed": np.clip(
                shared_shingles.sizes - min_index_overlap + levels,
                0,
                shared_shingles.sizes,
            ),
            "family": [core.min() for core in core_shingles],
            "kin": [core.max() for core in core_shingles],
        }
    )


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    """Return ``ceil(sizes * share)`` using integer arithmetic."""
    return -(-sizes * share.numerator // share.denominator)


def _compute_link_counts(
    prefixed: DataFrame, similarity: Fraction, count_links: bool, workspace: Workspace
) -> DataFrame:
    """Return per-tile ``node, root, links`` rows, plus one row for each precluster member."""
    match = partial(_match_tile, similarity=similarity)
    num_splits = _num_blocks(shuffle_partitions(prefixed.sparkSession))
    nodes = prefixed.drop("kin")
    preclusters = find_preclusters(
        prefixed,
        ["family", "kin"],
        _min_blocks_to_fit(MIN_BLOCK_NODES),
        match,
        workspace,
    )
    if preclusters is not None:
        if count_links:
            preclusters = _find_cliques(
                nodes.join(preclusters, "node"), similarity, workspace
            )
        else:
            preclusters = preclusters.withColumn("links", lit(0))
        nodes = nodes.join(preclusters.drop("links"), "node", "left").withColumn(
            "family", coalesce("clan", "family")
        )
    build = workspace.save(
        assign_blocks(nodes, "family", num_splits, workspace), replacing=prefixed
    )
    probe = workspace.save(_find_candidate_blocks(build, similarity)).join(
        build.drop("block"), "node"
    )
    link_counts = count_block_links(probe, build, num_splits, match, workspace)
    return (
        link_counts
        if preclusters is None
        else link_counts.union(preclusters.select("node", "clan", "links"))
    )


def _find_cliques(
    members: DataFrame, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Return ``node, clan, links`` for the members of each precluster that are guaranteed to form a clique.

    A precluster's core is the set of shingles present in a majority of its members. The intersection of two
    sets is at least the core minus each set's missing shingles, and their union is at most the core plus
    each set's extra shingles. They therefore link if both satisfy
    ``missing + similarity * extra <= (1 - similarity) * core / 2``.
    """
    members = workspace.save(
        members.select("node", "clan", "copies", "size", "shingles")
    )
    postings = members.selectExpr(
        "node", "clan", "copies", "size", "explode(shingles) AS shingle"
    )
    core_shingles = workspace.save(
        postings.groupBy("clan", "shingle")
        .count()
        .join(build_lookup_table(members, "clan", count("*").alias("members")), "clan")
        .where("2 * count > members")
        .selectExpr("clan", "shingle", "count(*) OVER (PARTITION BY clan) AS core")
    )
    numerator, denominator = similarity.as_integer_ratio()
    clique_members = workspace.save(
        postings.join(core_shingles, ["clan", "shingle"])
        .groupBy("node", "clan", "copies", "size", "core")
        .agg(count("*").alias("common"))
        .where(
            f"2 * ((core - common) * {denominator} + (size - common) * {numerator}) <= core * {denominator - numerator}"
        ),
        replacing=members,
    )
    clique_sizes = workspace.save(
        clique_members.groupBy("clan").agg(F.sum("copies").alias("total"))
    )
    return clique_members.join(clique_sizes, "clan").selectExpr(
        "node", "clan", "total - copies AS links"
    )


def _num_blocks(num_tasks: int) -> Column:
    """Return an aggregate expression for the number of blocks to split a group of nodes into.

    Every pair of blocks in a near-duplicate group is compared, so replication grows with the block count.
    Use only enough blocks to give each task a few tiles, unless memory limits require more.
    """
    blocks_for_parallelism = expr(
        f"least(count(*) / {MIN_BLOCK_NODES}, {math.isqrt(4 * num_tasks)})"
    )
    return greatest(_min_blocks_to_fit(MAX_BLOCK_NODES), blocks_for_parallelism)


def _min_blocks_to_fit(max_nodes: int) -> Column:
    """Return an aggregate for the block count needed to stay within ``max_nodes`` and ``MAX_BLOCK_SHINGLES``."""
    return expr(f"sum(greatest(1 / {max_nodes}, size / {MAX_BLOCK_SHINGLES}))")


def _find_candidate_blocks(nodes: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``node, block`` pairs where the block as a whole passes the node's size and count filters.

    If the ``clan`` column is present, blocks in a node's own precluster are excluded.
    """
    precluster_cols = ["clan"] if "clan" in nodes.columns else []
    nodes = nodes.fillna(NO_PRECLUSTER, precluster_cols)
    inverted_index = (
        nodes.selectExpr(
            *precluster_cols,
            "block",
            "level",
            "size",
            "explode(slice(shingles, 1, int(indexed))) AS shingle",
        )
        .groupBy("shingle", *precluster_cols, "block")
        .agg(
            expr("min(level) AS lowest"),
            expr("min(size) AS smallest"),
            expr("max(size) AS largest"),
        )
    )
    probes = nodes.selectExpr(
        *precluster_cols,
        "node",
        "level",
        "size",
        "explode(slice(shingles, 1, int(probed))) AS shingle",
    )
    if precluster_cols:
        # Join at the precluster level first so a probe does not fan out to every block in its own precluster.
        probes = (
            probes.withColumnRenamed("clan", "own")
            .join(inverted_index.select("shingle", "clan").distinct(), "shingle")
            .where(f"clan != own OR clan = {NO_PRECLUSTER}")
        )
    return (
        probes.join(inverted_index, ["shingle", *precluster_cols])
        .where(
            f"smallest <= size AND largest * {similarity.denominator} >= size * {similarity.numerator}"
        )
        .groupBy("node", "block")
        .agg(expr("count(*) >= min(least(level, lowest)) AS enough"))
        .where("enough")
        .drop("enough")
    )


def _match_tile(
    visitors: pa.Table, hosts: pa.Table, similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs in a tile's probe (``visitors``) and build (``hosts``) sides.

    A pair is emitted only if the probe set is larger, with ties broken by node id, so each link is found
    in exactly one tile.
    """

    def get_pair_values(column: str) -> tuple[np.ndarray, np.ndarray]:
        return visitors[column].to_numpy()[:, None], hosts[column].to_numpy()[None, :]

    (probe_size, build_size), (probe_node, build_node) = get_pair_values(
        "size"
    ), get_pair_values("node")
    probe_sets = RaggedArray.of_lists(visitors["shingles"])
    build_sets = RaggedArray.of_lists(hosts["shingles"])
    prefix_overlap = overlaps(
        probe_sets.heads(visitors["probed"].to_numpy()),
        build_sets.heads(hosts["indexed"].to_numpy()),
    )
    probe_is_larger = (probe_size > build_size) | (
        (probe_size == build_size) & (probe_node > build_node)
    )
    is_candidate = probe_is_larger & (
        prefix_overlap >= np.minimum(*get_pair_values("level"))
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    intersection_size = overlaps(probe_sets.take(rows), build_sets.take(columns))
    union_size = probe_size[rows] + build_size[:, columns] - intersection_size
    is_similar = (
        intersection_size * similarity.denominator >= union_size * similarity.numerator
    )
    row, column = np.nonzero(is_similar & is_candidate[np.ix_(rows, columns)])
    yield rows[row], columns[column]
