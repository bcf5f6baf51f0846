"""Base classes for streaming jobs, providing checkpoint locations and exactly-once table updates."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skerry.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Serialize stream startup so that one job never reads or restores another job's config overrides.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job with its checkpoints and tables in ``job_dir``. A new instance on that directory resumes it."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for the given input, keyed by sink name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> list[StreamingQuery]:
        """Start one query per sink. With no watermark to bound the state, RocksDB is the default state store.

        Args:
            stream_df: The streaming input.
            state_partitions: The number of state store partitions, overriding the session's shuffle
                partitions. Spark fixes this on the first run, and every micro-batch commits each partition.
            trigger: Arguments for ``DataStreamWriter.trigger``. Defaults to ``availableNow=True``.
        """
        settings = {
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, None
            )
            or _ROCKSDB_PROVIDER
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _START_LOCK, _stream_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**(trigger or {"availableNow": True}))
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a ``KeyedTable`` defined by the class's ``schema`` and ``key``.

    The batch ID is used as the table version, so a batch replayed after a failure is applied only once.
    """

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = KeyedTable(spark, f"{job_dir}/table", self.schema, self.key)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which run in update output mode."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch into the table as ``version``. Any other output must be written before the table."""
        self.table.merge(batch_df, version)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "table": self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.version:
            # Consume the replayed batch anyway: stateful operators only commit once all rows have been read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)


@contextmanager
def _stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a stream starts. The query keeps its own copy of them."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
