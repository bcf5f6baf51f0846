"""Helpers for creating, repartitioning and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.plans.scratch import StoredFrame


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, as a local relation whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan, by ``keys`` or else round-robin, if it has fewer partitions than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, as a balanced tree so that plan analysis stays fast for many inputs."""
    dfs = list(dfs)
    middle = len(dfs) // 2
    return (
        union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
        if middle
        else dfs[0]
    )


def union_stored(tables: Sequence[StoredFrame]) -> StoredFrame:
    """Union stored tables that have the same columns, without rewriting them."""
    return StoredFrame(
        frame=union_all(table.frame for table in tables),
        rows=sum(table.rows for table in tables),
        extra_bytes=sum(table.extra_bytes for table in tables),
        metrics={},
        paths=tuple(path for table in tables for path in table.paths),
        checkpoints=max(table.checkpoints for table in tables),
    )
