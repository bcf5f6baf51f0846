"""Mitigate data skew caused by hot keys, such as a hub node or a giant component.

Hot keys are detected from a small sample. The sample only affects the query plan: every row is processed
regardless of which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from skerry.plans.frames import create_local_df
from skerry.plans.limits import SessionLimits
from skerry.plans.scratch import StoredFrame, store

# Expected sample count of a key at the hot-key threshold. Keys with at least half this count are treated
# as hot. A key at twice the threshold is missed with probability below 1e-20.
_EXPECTED_HITS = 64

# Maximum number of hot keys to split off with an IN filter. Larger sets use a join.
_LISTED_KEYS = 100

# A key is salted once it reaches _OVERLOAD of the average partition size, into buckets of at most _PART_LOAD of it.
_OVERLOAD = 1 / 16
_PART_LOAD = 1 / 256


def find_hot_keys(frame: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` whose row count is roughly the session's ``hot_key_rows`` or more."""
    sample_df, min_count = _sample(
        frame.selectExpr(key), SessionLimits.of(frame.sparkSession)
    )
    return (
        sample_df.groupBy(key)
        .count()
        .where(f"count >= {min_count} AND {key} IS NOT NULL")
        .drop("count")
    )


def split_hot_keys(
    frame: DataFrame, key: str, rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``frame`` into rows with regular keys and rows with hot keys (``None`` if there are none).

    Use this before a window or list aggregation, where Spark cannot split a key across tasks. The threshold is
    the session's ``hot_key_rows``, regardless of table size. ``rows`` is an upper bound on the rows per key;
    if it is below the threshold, the scan is skipped.
    """
    if rows is not None and rows < SessionLimits.of(frame.sparkSession).hot_key_rows:
        return frame, None
    hot_keys_df = find_hot_keys(frame, key)
    hot_keys = [
        row[0] for row in hot_keys_df.orderBy(key).limit(_LISTED_KEYS + 1).collect()
    ]
    if not hot_keys:
        return frame, None
    if len(hot_keys) <= _LISTED_KEYS:
        is_hot = col(key).isin(hot_keys).eqNullSafe(True)
        return frame.where(~is_hot), frame.where(is_hot)
    stored_keys = store(hot_keys_df)
    return join_skewed(frame, stored_keys, key, "left_anti"), join_skewed(
        frame, stored_keys, key, "left_semi"
    )


def join_skewed(
    rows: DataFrame,
    table: StoredFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have skewed join keys, with a ``table`` that has few rows per key.

    The table is broadcast if its measured size is small enough. Otherwise rows with hot keys are salted, and the
    table's rows for those keys are replicated once per salt value.

    Args:
        rows: The left side of the join.
        table: The right side of the join.
        on: The join key columns, present on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_from: A DataFrame with the same hot keys as ``rows`` that is cheaper to scan.
    """
    on = [on] if isinstance(on, str) else list(on)
    if table.is_small:
        return rows.join(broadcast(table.frame), on, how)
    salted_keys = _SaltedKeys(rows, on, keys_from or rows)
    return salted_keys.join(salted_keys.scatter(rows), table.frame, how)


class RepeatedJoin:
    """Context manager version of ``join_skewed`` for joining the same rows with a new table in each iteration.

    The first time a table is too large to broadcast, hot keys are detected and the left side is salted,
    repartitioned, sorted and cached. After that, only the right side is shuffled.
    """

    def __init__(self, rows: DataFrame, *on: str):
        self._rows, self._on = rows, list(on)
        self._salts: _SaltedKeys | None = None
        self._laid_out: DataFrame | None = None

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._laid_out:
            self._laid_out.unpersist()

    def join(self, table: StoredFrame, how: str = "inner") -> DataFrame:
        if table.is_small:
            return self._rows.join(broadcast(table.frame), self._on, how)
        if not self._salts:
            self._salts = salted_keys = _SaltedKeys(self._rows, self._on, self._rows)
            num_partitions = SessionLimits.of(
                self._rows.sparkSession
            ).shuffle_partitions
            salted_df = salted_keys.scatter(self._rows).repartition(
                num_partitions, *salted_keys.keys
            )
            self._laid_out = salted_df.sortWithinPartitions(*salted_keys.keys).persist()
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._laid_out.count()
        return self._salts.join(self._laid_out, table.frame, how)


class _SaltedKeys:
    """The skewed keys of a join and the number of salt buckets for each.

    Each key has at least ``_OVERLOAD`` of an average partition's rows, so there are at most ``1 / _OVERLOAD``
    such keys per shuffle partition.
    """

    def __init__(self, rows: DataFrame, on: list[str], keys_from: DataFrame):
        spark = rows.sparkSession
        dtypes = dict(rows.dtypes)
        limits = SessionLimits.of(spark)
        self._key = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in on)}) AS _key"
        sample_df, min_count = _sample(keys_from.selectExpr(self._key), limits)
        # The rollup's grand total has a null key and sorts first.
        counts_df = (
            sample_df.rollup("_key")
            .count()
            .where(f"count >= {min_count}")
            .orderBy(desc("count"), "_key")
        )
        key_counts = dict(
            counts_df.limit(1 + round(limits.shuffle_partitions / _OVERLOAD)).collect()
        )
        avg_load = key_counts.pop(None, 0) / limits.shuffle_partitions
        hot_keys = [
            (key, math.ceil(count / avg_load / _PART_LOAD))
            for key, count in key_counts.items()
            if count >= _OVERLOAD * avg_load
        ]
        self._parts = (
            broadcast(create_local_df(spark, hot_keys, "_key bigint, _parts int"))
            if hot_keys
            else None
        )
        self.keys = [*on, "_salt"] if hot_keys else on

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt. It is independent of row order, so task retries produce the same values."""
        hashable_cols = [
            f"`{name}`"
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salt_expr = (
            f"pmod(hash(spark_partition_id(), {', '.join(hashable_cols)}), _parts)"
        )
        return self._salted(rows, f"IF(_parts IS NULL, 0, {salt_expr})")

    def join(self, salted_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        replicated_df = self._salted(
            table, "explode(sequence(0, coalesce(_parts, 1) - 1))"
        )
        return salted_df.join(replicated_df, self.keys, how).drop("_salt")

    def _salted(self, frame: DataFrame, salt_expr: str) -> DataFrame:
        if not self._parts:
            return frame
        joined_df = frame.selectExpr("*", self._key).join(self._parts, "_key", "left")
        return joined_df.selectExpr("* EXCEPT (_key, _parts)", f"{salt_expr} AS _salt")


def _sample(frame: DataFrame, limits: SessionLimits) -> tuple[DataFrame, float]:
    """Return a sample of ``frame`` and the minimum sample count at which a key is considered hot."""
    fraction = min(1.0, _EXPECTED_HITS / limits.hot_key_rows)
    return frame.sample(fraction, seed=0), fraction * limits.hot_key_rows / 2
