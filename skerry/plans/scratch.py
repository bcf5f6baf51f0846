"""Materialize intermediate results in the cluster's shared checkpoint directory.

Iterative jobs materialize every step there. This truncates the lineage, lets the job survive executor loss,
and collects metrics during the write, so the next step can choose its plan from exact sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skerry.plans import files
from skerry.plans.limits import SessionLimits

VALUE_BYTES = 8

# Overhead of a string or array in a hashed relation, excluding its content: offsets, padding and a wider entry.
_SEQUENCE_BYTES = 64
_SEQUENCE_TYPES = (StringType, BinaryType, ArrayType)

# A checkpoint inherits its plan's size estimate, and joins multiply estimates, so they grow until
# query planning stalls. Writing Parquet after this many checkpoints resets the statistics.
_MAX_CONSECUTIVE_CHECKPOINTS = 4

# IDs rarely repeat enough to benefit from dictionary encoding, and scratch tables need no _SUCCESS marker.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_active_scratch: ContextVar[Scratch | None] = ContextVar("skerry_scratch", default=None)


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder in its warehouse.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        configured_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/skerry-checkpoints"
    )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for output that is not cleaned up automatically."""
    return f"{get_app_checkpoint_dir(spark)}/{files.generate_unique_name(prefix)}"


@dataclass(frozen=True)
class StoredFrame:
    """A materialized DataFrame and the metrics collected while it was written.

    Attributes:
        frame: The DataFrame that reads the materialized data.
        rows: The row count, or an upper bound after a filter whose matches were not counted.
        extra_bytes: An upper bound on the total size of string and array contents.
        metrics: The values of the aggregates requested at write time.
        paths: The scratch directories that ``frame`` reads.
        checkpoints: The number of consecutive checkpoints that produced this data.
    """

    frame: DataFrame
    rows: int
    extra_bytes: int
    metrics: Mapping[str, Any]
    paths: tuple[str, ...] = ()
    checkpoints: int = 0

    @classmethod
    def measured(
        cls, frame: DataFrame, observed_metrics: Mapping[str, Any], **kwargs: Any
    ) -> StoredFrame:
        """Create an instance from a materialized DataFrame and the metrics collected by ``observe_metrics``."""
        metrics = dict(observed_metrics)
        return cls(
            frame,
            metrics.pop("rows"),
            metrics.pop("extra_bytes", None) or 0,
            metrics,
            **kwargs,
        )

    @property
    def size_bytes(self) -> int:
        """An upper bound on the in-memory size of the data."""
        leaf_types = (dtype for _, dtype in _leaves(self.frame.schema))
        row_bytes = sum(
            _SEQUENCE_BYTES if isinstance(dtype, _SEQUENCE_TYPES) else VALUE_BYTES
            for dtype in leaf_types
        )
        return self.rows * row_bytes + self.extra_bytes

    @property
    def is_small(self) -> bool:
        """Whether the size is within the session's broadcast threshold."""
        return (
            self.size_bytes <= SessionLimits.of(self.frame.sparkSession).broadcast_bytes
        )

    def view(self, frame: DataFrame, rows: int | None = None) -> StoredFrame:
        """Wrap a DataFrame derived from this one. ``rows`` bounds its row count and defaults to the current count."""
        return replace(self, frame=frame, rows=self.rows if rows is None else rows)

    def select(self, *columns: str) -> StoredFrame:
        """Project the given SQL expressions."""
        return self.view(self.frame.selectExpr(*columns))

    def where(self, condition: str, rows: int | None = None) -> StoredFrame:
        """Filter by a SQL condition. ``rows`` is the number of matching rows, if known."""
        return self.view(self.frame.where(condition), rows)

    def lookup(self, *columns: str) -> DataFrame:
        """Return the data, optionally projected, for the right side of a join, with a broadcast hint if it is small.

        If the left side can have hot keys, use ``skew.join_skewed`` instead.
        """
        table = self.select(*columns) if columns else self
        return broadcast(table.frame) if table.is_small else table.frame


def _leaves(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, f"{name}.")
        else:
            yield name, field.dataType


def _variable_size_exprs(schema: StructType) -> Iterator[str]:
    """Yield SQL expressions for the size in bytes of each string, binary and array value in a row."""
    for name, dtype in _leaves(schema):
        if isinstance(dtype, (StringType, BinaryType)):
            yield f"coalesce(octet_length({name}), 0L)"
        elif isinstance(dtype, ArrayType):
            element_schema = StructType().add("element", dtype.elementType)
            yield f"{VALUE_BYTES * len(list(_leaves(element_schema)))} * coalesce(array_size({name}), 0L)"
            if element_size_expr := " + ".join(_variable_size_exprs(element_schema)):
                yield f"coalesce(aggregate({name}, 0L, (total, element) -> total + {element_size_expr}), 0L)"


def observe_metrics(
    frame: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the size of ``frame`` and the given SQL aggregates on its next write."""
    size_exprs = list(_variable_size_exprs(frame.schema))
    aggregates = {"rows": "count(1)", **metrics}
    if size_exprs:
        aggregates["extra_bytes"] = f"sum({' + '.join(size_exprs)})"
    observation = Observation()
    metric_cols = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return frame.observe(observation, *metric_cols), observation


class Scratch:
    """Context manager that materializes intermediate results and deletes them on exit.

    Tables passed to ``keep`` are transferred to the enclosing scope, or left on disk if there is none. Wrapping
    both a job and the action on its result in one ``Scratch`` therefore cleans up all intermediate files.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.limits = SessionLimits.of(spark)
        self._folder = get_app_checkpoint_dir(spark)
        self._owned: set[str] = set()

    def __enter__(self) -> Scratch:
        self._enclosing = _active_scratch.get()
        self._token = _active_scratch.set(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _active_scratch.reset(self._token)
        self._remove_own(self._owned)

    def new_folder(self, prefix: str) -> str:
        """Return a unique path in the checkpoint directory that is deleted when this scope exits."""
        path = f"{self._folder}/{files.generate_unique_name(prefix)}"
        self._owned.add(path)
        return path

    def store(
        self, frame: DataFrame, like: StoredFrame | None = None, **metrics: str
    ) -> StoredFrame:
        """Materialize ``frame`` and compute the SQL aggregates in ``metrics`` in the same pass.

        ``like`` is a size hint: a stored table of roughly the expected size. Small results use reliable
        checkpoints, which have less per-job overhead; others use Parquet, which is cheaper per row.
        """
        observed_df, observation = observe_metrics(frame, metrics)
        if (
            like
            and like.rows <= self.limits.task_rows
            and like.checkpoints < _MAX_CONSECUTIVE_CHECKPOINTS
        ):
            # toDF assigns new expression IDs. Without them, a join back to the source can fail to resolve.
            stored_df = observed_df.toDF(*frame.columns).checkpoint()
            checkpoints = like.checkpoints + 1
            path = (
                stored_df._jdf.queryExecution()
                .analyzed()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            self._owned.add(path)
        else:
            path, checkpoints = self.new_folder("scratch"), 0
            observed_df.write.options(**_WRITE_OPTIONS).parquet(path)
            stored_df = self.spark.read.schema(frame.schema).parquet(path)
        return StoredFrame.measured(
            stored_df, observation.get, paths=(path,), checkpoints=checkpoints
        )

    def advance(
        self, previous_state: StoredFrame, frame: DataFrame, **metrics: str
    ) -> StoredFrame:
        """Materialize the next iteration's state and drop the previous one."""
        next_state = self.store(frame, previous_state, **metrics)
        self.drop(previous_state)
        return next_state

    def drop(self, *tables: StoredFrame) -> None:
        """Delete tables before the scope exits. Tables that this scope does not own are ignored."""
        self._remove_own({path for table in tables for path in table.paths})

    def keep(self, table: StoredFrame) -> StoredFrame:
        """Exclude a table from this scope's cleanup, for results that still read it after the scope exits."""
        paths = self._owned.intersection(table.paths)
        self._owned -= paths
        if self._enclosing:
            self._enclosing._owned |= paths
        return table

    def _remove_own(self, paths: set[str]) -> None:
        for path in self._owned & paths:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._owned.remove(path)


def store(
    frame: DataFrame, like: StoredFrame | None = None, **metrics: str
) -> StoredFrame:
    """Materialize a table that the caller's result depends on. The enclosing ``Scratch``, if any, owns it."""
    with Scratch(frame.sparkSession) as scratch:
        return scratch.keep(scratch.store(frame, like, **metrics))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files. The enclosing ``Scratch``, if any, owns it."""
    scratch = _active_scratch.get()
    return scratch.new_folder(prefix) if scratch else new_folder(spark, prefix)
