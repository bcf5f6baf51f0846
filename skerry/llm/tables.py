"""Readers for the Parquet input tables of the corpus jobs, stored as ``<data_dir>/<table_name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.plans.frames import ensure_min_partitions

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_columns(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table. All other columns are pruned from the scan."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)


def read_repartitioned(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    partition_key: str,
    *columns: str,
) -> DataFrame:
    """Like ``read_columns``, but repartition by ``partition_key`` if there are too few splits to use all cores.

    Intended for jobs with expensive per-row processing.
    """
    return ensure_min_partitions(
        read_columns(spark, data_dir, table_name, partition_key, *columns),
        partition_key,
    )
