"""Size thresholds for choosing between plans. They affect speed, memory use and iteration counts, never labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class IterationLimitError(RuntimeError):
    """Raised when an iterative job does not converge within its iteration limit. No partial result is returned."""


@dataclass(frozen=True)
class SessionLimits:
    """Size limits read from a Spark session's configuration.

    Attributes:
        task_rows: Target number of rows per task (``spark.skerry.taskRows``).
        block_rows: Number of rows a Python worker holds in memory at once (``spark.skerry.blockRows``).
        hot_key_rows: Row count at which a key is treated as hot (``spark.skerry.hotKeyRows``).
        broadcast_bytes: Maximum uncompressed size to broadcast (``spark.skerry.broadcastBytes``).
            It is -1 if the session disables Spark's automatic broadcast joins.
        shuffle_partitions: ``spark.sql.shuffle.partitions``.
    """

    task_rows: int
    block_rows: int
    hot_key_rows: int
    broadcast_bytes: int
    shuffle_partitions: int

    @classmethod
    def of(cls, spark: SparkSession) -> SessionLimits:
        get_conf = spark.conf.get
        broadcast_enabled = not get_conf(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return cls(
            task_rows=int(get_conf("spark.skerry.taskRows", "250000")),
            block_rows=int(get_conf("spark.skerry.blockRows", "2000000")),
            hot_key_rows=int(get_conf("spark.skerry.hotKeyRows", "100000")),
            broadcast_bytes=(
                int(get_conf("spark.skerry.broadcastBytes", "33554432"))
                if broadcast_enabled
                else -1
            ),
            shuffle_partitions=int(get_conf("spark.sql.shuffle.partitions")),
        )

    def tasks_for(self, num_rows: int) -> int:
        """Return the number of tasks needed to process ``num_rows`` with at most ``task_rows`` per task."""
        return max(1, -(-num_rows // self.task_rows))
