"""Read and write directories of plain or compressed UTF-8 text files with LF, CRLF or CR line endings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    url_encode,
    when,
)

from eventlens.folders import HadoopDirectory, Workspace
from eventlens.operators.joins import collect_if_small

LINES_PER_TASK = 2_000_000

# Spark cannot set output file names, so a restored file's name is stored in this partition column.
_FILE_NAME_PARTITION = "delivered_as"
_BYTE_ORDER_MARK = "\ufeff"


def scan_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read each ``line`` under ``path`` with its source ``file_path`` and ``block`` offset.

    ``depth`` is the number of leading directories in ``file_path`` that belong to ``path`` itself.
    """
    reader = spark.readStream if streaming else spark.read
    depth = HadoopDirectory(spark, re.sub(r"/[^/]*[*?\[{].*", "/", path)).depth
    return (
        reader.options(recursiveFileLookup=True, **(options or {}))
        .text(path)
        .selectExpr(
            "_metadata.file_path",
            f"{depth} AS depth",
            "_metadata.file_block_start AS block",
            "value AS line",
        )
    )


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read the files under ``path`` as one row per ``line``."""
    return scan_files(spark, path, streaming).select("line")


def read_numbered_lines(
    spark: SparkSession, path: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read the files under ``path`` as ``file_name, line_no, line``, with names relative to ``path``."""
    return number_lines(scan_files(spark, path), workspace or Workspace(spark, "lines"))


def number_lines(scanned_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Convert :func:`scan_files` output to ``file_name, line_no, line``, preserving any extra columns.

    Each task reads a block's lines in order and saves them with consecutive IDs, so a file is
    decompressed only once. Per-block offsets map the IDs to line numbers, which avoids sorting the
    lines or shuffling them by file.
    """
    spark = scanned_df.sparkSession
    lines_df = workspace.save(
        scanned_df.withColumn("row_id", monotonically_increasing_id())
    )
    blocks_df = (
        lines_df.groupBy("file_path", "depth", "block")
        .agg(expr("count(*) AS lines"), expr("max(row_id) AS last_id"))
        .select(
            "file_path",
            "block",
            "lines",
            _decode_file_name("file_path", "depth").alias("file_name"),
            expr(
                "sum(lines) OVER (PARTITION BY file_path ORDER BY block) - last_id AS shift"
            ),
        )
    )
    collected_blocks = collect_if_small(blocks_df)
    if collected_blocks is not None:
        blocks_df = broadcast(spark.createDataFrame(collected_blocks, blocks_df.schema))
        line_counts = collected_blocks["lines"].to_pylist()
        parallelism = spark.sparkContext.defaultParallelism
        # Gzip is not splittable. Repartition on skew so that a large file is still parsed in parallel.
        if max(line_counts, default=0) > 2 * sum(line_counts) / parallelism:
            lines_df = lines_df.repartition(
                max(parallelism, sum(line_counts) // LINES_PER_TASK), "row_id"
            )
    return lines_df.join(blocks_df, ["file_path", "block"]).selectExpr(
        "file_name",
        "row_id + shift AS line_no",
        *scanned_df.drop("file_path", "depth", "block").columns,
    )


def restore_files(
    lines_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived ``file_name, line_no, line`` rows back as one gzip file per file name.

    The files are appended to ``path``, and :func:`read_numbered_lines` reads them back as the same rows.
    A gzip file is a single stream, so each is written by one task.
    """
    # Prevent constant folding of partition columns, which would make the writer re-sort and lose line order.
    partition_cols = inline(
        array(
            struct(*partition_by, url_encode("file_name").alias(_FILE_NAME_PARTITION))
        )
    )
    (
        lines_df.select(
            partition_cols,
            "line_no",
            escape_leading_bom("line", expr("line_no = 1")).alias("line"),
        )
        .repartition(_FILE_NAME_PARTITION)
        .sortWithinPartitions(*partition_by, _FILE_NAME_PARTITION, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*partition_by, _FILE_NAME_PARTITION)
        .text(path, compression="gzip")
    )


def escape_leading_bom(text_column: str, is_first_line: Column) -> Column:
    """Double a leading byte order mark on a file's first line, since readers strip the first one."""
    needs_escape = is_first_line & col(text_column).startswith(_BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(_BYTE_ORDER_MARK), text_column)).otherwise(
        col(text_column)
    )


def _decode_file_name(uri: str, depth: str) -> Column:
    # A restored name is percent-encoded three times: by restore_files, the partition writer and the URI.
    restored_name = (
        f"nullif(regexp_extract({uri}, '/{_FILE_NAME_PARTITION}=([^/]+)/[^/]+$'), '')"
    )
    file_depth = f"regexp_count(regexp_replace({uri}, '^[^/]*//[^/]*', ''), '/')"
    relative_path = f"replace(substring_index({uri}, '/', -greatest({file_depth} - {depth}, 1)), '+', '%2B')"
    return expr(
        f"url_decode(coalesce(url_decode(url_decode({restored_name})), {relative_path}))"
    )
