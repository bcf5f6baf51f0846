"""A Parquet table that supports upserts and deletes, for clusters without a table format that supports MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skerry.plans.frames import union_stored, create_local_df
from skerry.plans.journal import Journal
from skerry.plans.scratch import Scratch, StoredFrame

_MAX_CHANGE_SETS = 8


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus subsequent change sets.

    A merge writes only its changes. Every few merges the change sets are compacted into one, or into the
    base once they have at least as many rows as it does. Versions are committed atomically by a single writer.

    Compacted versions stay readable until the next compaction, which deletes those written by this instance.
    A long-running job therefore retains a bounded number of versions and never touches files from other runs.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: str, key: Sequence[str]
    ):
        self._journal = Journal(spark, table_dir)
        self._empty = create_local_df(spark, [], schema)
        self._key = list(key)

    @property
    def version(self) -> int:
        """The latest version, or -1 before the first merge."""
        return max(self._journal.numbers, default=-1)

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version, unaffected by later merges. Use it before two more compactions."""
        parts = list(self._parts().values())
        return (
            self._newest_rows(parts)
            .where("NOT deleted")
            .selectExpr(*self._empty.columns)
            if parts
            else self._empty
        )

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes_df``, which has one row per key. Rows whose optional ``deleted`` flag is true are deletes.

        ``version`` must be greater than the latest version, and defaults to the next one.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            raise ValueError(
                f"Version {version} is not newer than the table's version {self.version}"
            )
        deleted_expr = (
            "deleted" if "deleted" in changes_df.columns else "false AS deleted"
        )
        commit_df = changes_df.selectExpr(
            *self._empty.columns, deleted_expr, f"{version}L AS version"
        )
        active_parts = self._parts()
        parts = list(active_parts.values())
        if len(parts) <= _MAX_CHANGE_SETS:
            self._journal.commit(version, commit_df, since=str(version))
            return
        parts_to_compact = (
            parts
            if sum(part.rows for part in parts[1:]) >= parts[0].rows
            else parts[1:]
        )
        with Scratch(changes_df.sparkSession) as scratch:
            commit_df = self._newest_rows([*parts_to_compact, scratch.store(commit_df)])
            self._journal.commit(
                version, commit_df, since=str(parts_to_compact[0].metrics["since"])
            )
        self._journal.discard(set(self._journal.numbers) - {*active_parts, version})

    def _parts(self) -> dict[int, StoredFrame]:
        """Return the base and change sets by version, oldest first. Each covers versions from ``since`` to its own."""
        parts, since = {}, self.version + 1
        for version in reversed(self._journal.numbers):
            if version < since:
                parts[version] = self._journal.load(version)
                since = parts[version].metrics["since"]
        return dict(reversed(parts.items()))

    def _newest_rows(self, parts: Sequence[StoredFrame]) -> DataFrame:
        """Return the latest row per key. The first part is not shuffled if the rest are small enough to broadcast."""
        if len(parts) == 1:
            return parts[0].frame
        changes = union_stored(parts[1:])
        latest_df = changes.frame
        if len(parts) > 2:
            latest_df = (
                latest_df.groupBy(*self._key)
                .agg(expr("max_by(struct(*), version) AS row"))
                .selectExpr("row.*")
            )
        return latest_df.unionByName(
            parts[0].frame.join(changes.lookup(*self._key), self._key, "left_anti")
        )
