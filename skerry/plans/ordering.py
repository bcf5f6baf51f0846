"""Row numbers and running totals that avoid moving a whole table, or a whole group, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skerry.plans.limits import SessionLimits
from skerry.plans.scratch import StoredFrame, store


def add_row_index(
    df: DataFrame, order_cols: Sequence[str], name: str, like: StoredFrame | None = None
) -> StoredFrame:
    """Add a zero-based row index column ``name``, ordered by ``order_cols``.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes, one row
    per partition, are summed in a single task and broadcast.
    """
    partitioned = store(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        like,
    )
    offsets_df = (
        partitioned.frame.groupBy("_range")
        .agg(expr("count(1) AS size"), expr("min(_serial) AS first_serial"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first_serial AS _shift"
        )
    )
    joined_df = partitioned.frame.join(broadcast(offsets_df), "_range")
    return partitioned.view(
        joined_df.selectExpr(*df.columns, f"_serial + _shift AS {name}")
    )


def add_group_offsets(
    table: StoredFrame, group_cols: Sequence[str], key: str, weight: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the sum of ``weight`` over the preceding rows of each group.

    The row order is arbitrary but deterministic; ``key`` uniquely identifies a row. Groups are salted into
    enough buckets to keep task sizes bounded even if one group contains every row.
    """
    num_buckets = SessionLimits.of(table.frame.sparkSession).tasks_for(table.rows)
    group_sql = ", ".join(group_cols)

    def prefix_sum_sql(value: str, partition: str, order: str) -> str:
        return f"sum({value}) OVER (PARTITION BY {partition} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - {value}"

    if num_buckets == 1:
        return table.frame.selectExpr(
            "*", f"{prefix_sum_sql(weight, group_sql, key)} AS {name}"
        )
    salted_df = table.frame.selectExpr(
        "*", f"pmod(xxhash64({key}), {num_buckets}) AS _slice"
    )
    bucket_offsets_df = (
        salted_df.groupBy(*group_cols, "_slice")
        .agg(expr(f"sum({weight}) AS total"))
        .selectExpr(
            *group_cols,
            "_slice",
            f"{prefix_sum_sql('total', group_sql, '_slice')} AS _start",
        )
    )
    row_offset = prefix_sum_sql(weight, f"{group_sql}, _slice", key)
    return salted_df.join(bucket_offsets_df, [*group_cols, "_slice"]).selectExpr(
        *table.frame.columns, f"_start + {row_offset} AS {name}"
    )
