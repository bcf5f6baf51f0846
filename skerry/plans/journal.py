"""Durable, numbered checkpoint tables that let a job resume after a restart."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skerry.plans import files
from skerry.plans.scratch import StoredFrame, observe_metrics


class Journal:
    """A single-writer directory of numbered Parquet tables.

    Each attempt writes to its own directory, and a table becomes visible only once its commit file points
    to that directory. A partially written table is therefore never read and never blocks a retry.

    Attributes:
        numbers: Numbers of the tables committed before this instance was created or through it, ascending.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory
        self._commits = f"{directory}/commits"
        self._written: dict[int, str] = {}
        self.numbers = sorted(
            int(name.removesuffix(".json"))
            for name in files.list_names(spark, self._commits)
        )

    def commit(self, number: int, frame: DataFrame, **metrics: str) -> StoredFrame:
        """Write and commit the next table, recording the values of the SQL aggregates in ``metrics``."""
        table_name = files.generate_unique_name(f"table-{number}")
        observed_df, observation = observe_metrics(frame, metrics)
        observed_df.write.parquet(f"{self.folder}/{table_name}")
        entry = {
            "name": table_name,
            "schema": frame.schema.jsonValue(),
            "observed": observation.get,
        }
        files.write_text_atomically(
            self.spark, self._commits, f"{number}.json", json.dumps(entry)
        )
        self.numbers.append(number)
        self._written[number] = f"{self.folder}/{table_name}"
        return self._open(entry)

    def discard(self, numbers: Iterable[int]) -> None:
        """Delete the data of tables that will not be loaded again. Only tables written by this instance are deleted."""
        for number in self._written.keys() & numbers:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._written.pop(number)
            )
            fs.delete(hadoop_path, True)

    def load(self, number: int) -> StoredFrame:
        return self._open(
            json.loads(files.read_text(self.spark, f"{self._commits}/{number}.json"))
        )

    def _open(self, entry: dict) -> StoredFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return StoredFrame.measured(
            reader.parquet(f"{self.folder}/{entry['name']}"), entry["observed"]
        )
