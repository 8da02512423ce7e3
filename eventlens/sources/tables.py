"""Readers for recorded Parquet input tables and writers for plain Parquet output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.folders import HadoopDirectory
from eventlens.session import new_scratch_path, generate_unique_name

SCHEMAS = {
    "taxi_fares": """
        fare_id BIGINT, arrived_at TIMESTAMP_NTZ, ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT,
        start_time TIMESTAMP_NTZ, payment_type STRING,
        tip DECIMAL(12,2), tolls DECIMAL(12,2), total_fare DECIMAL(12,2)""",
    "ride_events": """
        event_id BIGINT, arrived_at TIMESTAMP_NTZ, ride_id BIGINT, is_start BOOLEAN,
        start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ,
        start_lon DOUBLE, start_lat DOUBLE, end_lon DOUBLE, end_lat DOUBLE,
        passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT""",
    "fare_lines": "file_name STRING, line_no BIGINT, line STRING",
    "ride_lines": "file_name STRING, line_no BIGINT, line STRING",
    "text_lines": "line_id BIGINT, arrived_at TIMESTAMP_NTZ, sender STRING, line STRING",
    "documents": "doc_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it has fewer partitions than cores.

    Intended for tables whose rows cost far more to process than to shuffle.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_table(
    rows: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the table ``<output>/<name>`` and return a DataFrame over the written files.

    An existing table of that name is replaced and archived in ``<output>/_replaced``.
    """
    spark = rows.sparkSession
    path = HadoopDirectory(spark, output or new_scratch_path(spark, name)).claim(name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_report(
    rows: DataFrame,
    output: str,
    section_columns: Sequence[str] = (),
    batch_id: int | None = None,
) -> None:
    """Write the ``report`` column as text files under ``<output>/report``, optionally as one batch.

    If ``section_columns`` is given, each section's lines stay together in one file, sorted by ``rnk``.
    """
    if section_columns:
        rows = rows.repartition(*section_columns).sortWithinPartitions(
            *section_columns, "rnk"
        )
    name = "report" if batch_id is None else f"report/batch={batch_id}"
    rows.select("report").write.text(
        HadoopDirectory(rows.sparkSession, output).claim(name)
    )


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch partition, replacing any earlier attempt, and return a DataFrame over its files."""
    return write_table(rows, path, f"batch={batch_id}")


def route_batch(rows: DataFrame, path: str, batch_id: int, split_by: str) -> None:
    """Write a batch like :func:`append_batch`, to a table partitioned by ``split_by`` and then by batch."""
    spark = rows.sparkSession
    table_dir = HadoopDirectory(spark, path)
    batch_partition = f"batch={batch_id}"
    staging_name = f"_attempt-{generate_unique_name()}"
    staging_dir = HadoopDirectory(spark, table_dir.claim(staging_name))
    rows.write.partitionBy(split_by).parquet(staging_dir.path)
    for partition in table_dir.names():
        table_dir.set_aside(f"{partition}/{batch_partition}")
    for partition in staging_dir.names():
        table_dir.move(f"{staging_name}/{partition}", f"{partition}/{batch_partition}")
    table_dir.release()


def read_table_or_empty(
    spark: SparkSession, path: str, schema: str | StructType, where: str = "true"
) -> DataFrame:
    """Read a table with ``schema``, or return an empty DataFrame if nothing has been written yet.

    ``where`` may also reference partition columns that are not returned, such as ``batch``.
    """
    empty_df = create_empty_df(spark, schema)
    if not HadoopDirectory(spark, path).names():
        return empty_df
    return (
        spark.read.schema(schema).parquet(path).where(where).select(*empty_df.columns)
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).drop("id").to(struct_type.toNullable()).limit(0)
