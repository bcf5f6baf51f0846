"""Scale the number of partitions with the graph so that task sizes stay bounded.

Spark sizes tasks by compressed bytes. A row of a few IDs takes 10 to 30 times as much space in a sort or a hash
table, so default-sized tasks fill their memory and spill.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from skerry.plans.limits import SessionLimits

# Ratio of a task's row capacity to the minimum row count that justifies launching it.
_FULL_TASK_FACTOR = 4

_BYTE_SIZE_CAPS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12 << 20,
}


def repartition_by_row_count(
    df: DataFrame, rows: int, *keys: str | Column
) -> DataFrame:
    """Repartition about ``rows`` rows by ``keys`` into partitions of bounded size. Assumes no hot keys."""
    num_partitions = _estimate_num_partitions(df.sparkSession, rows)
    partition_args = (
        [num_partitions]
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
    return df.repartition(*partition_args, *keys)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit task sizes for the actions in a ``with`` block whose largest shuffle has about ``rows`` rows.

    The shuffle after a partial aggregation can only be sized through config, so the session config is overridden
    until the block exits. Values that already give smaller tasks are kept. Parquet output uses zstd meanwhile.
    """
    num_partitions, overrides = _estimate_num_partitions(spark, rows), {}
    if num_partitions > 1:
        overrides = {
            key: min(cap, _parse_byte_size(spark.conf.get(key)))
            for key, cap in _BYTE_SIZE_CAPS.items()
        }
        overrides["spark.sql.shuffle.partitions"] = max(
            num_partitions, SessionLimits.of(spark).shuffle_partitions
        )
        overrides["spark.sql.parquet.compression.codec"] = "zstd"
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_for_both_ends(spark: SparkSession, rows: int) -> Iterator[None]:
    """Apply ``sized_for`` with half the input split size, for scans that hold one entry per edge endpoint."""
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with sized_for(spark, rows):
        if _estimate_num_partitions(spark, rows) > 1:
            spark.conf.set(
                split_size_key,
                str(_parse_byte_size(spark.conf.get(split_size_key)) // 2),
            )
        yield


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    return SessionLimits.of(spark).tasks_for(rows // _FULL_TASK_FACTOR)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
