"""Backfill a streaming job from an archived feed."""

from __future__ import annotations

import json
from itertools import pairwise

from pyspark.sql import DataFrame

from skerry.plans import files
from skerry.plans.limits import SessionLimits
from skerry.streaming.base import StreamJob

_PLAN_FILE = "deliveries.json"


def replay(
    archive: DataFrame, arrival_col: str, job: StreamJob, deliveries: int = 3
) -> DataFrame:
    """Stream all rows of ``archive`` through ``job`` and return the job's result.

    The rows are written unchanged to ``<job folder>/landing`` in deliveries of roughly equal row count,
    each a consecutive range of the non-null integer column ``arrival_col``. After each delivery the job
    resumes from its checkpoint, processes the available data and stops, as a scheduled run would. An
    interrupted replay reuses its saved ranges and does not rewrite completed deliveries.
    """
    spark = archive.sparkSession
    if not files.exists(spark, f"{job.folder}/{_PLAN_FILE}"):
        files.write_text_atomically(
            spark,
            job.folder,
            _PLAN_FILE,
            json.dumps(_plan_deliveries(archive, arrival_col, deliveries)),
        )
    row_count, bounds = json.loads(files.read_text(spark, f"{job.folder}/{_PLAN_FILE}"))
    # A session sized for the whole graph has far more shuffle partitions than the streaming state needs.
    limits = SessionLimits.of(spark)
    num_partitions = min(
        limits.shuffle_partitions,
        max(limits.tasks_for(row_count), spark.sparkContext.defaultParallelism),
    )

    landing_dir = f"{job.folder}/landing"
    for index, (start, end) in enumerate(pairwise(bounds)):
        delivery_dir = f"{landing_dir}/delivery-{index}"
        if not files.exists(spark, delivery_dir):
            staging_dir = f"{landing_dir}/{files.generate_unique_name('_delivery')}"
            archive.where(f"{arrival_col} BETWEEN {start} AND {end - 1}").write.parquet(
                staging_dir
            )
            files.rename(spark, staging_dir, delivery_dir)
        job.catch_up(
            spark.readStream.schema(archive.schema).parquet(
                landing_dir, recursiveFileLookup=True
            ),
            num_partitions,
        )
    return job.result()


def _plan_deliveries(
    archive: DataFrame, arrival_col: str, deliveries: int
) -> tuple[int, list[int]]:
    """Return the row count and the ``arrival_col`` boundaries of the half-open delivery ranges."""
    probabilities = ", ".join(f"{index / deliveries}D" for index in range(deliveries))
    stats_df = archive.selectExpr(
        "count(1)",
        f"min({arrival_col})",
        f"approx_percentile({arrival_col}, array({probabilities}))",
        f"max({arrival_col})",
    )
    row_count, min_arrival, quantiles, max_arrival = stats_df.first()
    return row_count, (
        [min_arrival, *quantiles[1:], max_arrival + 1] if row_count else [0, 0]
    )
