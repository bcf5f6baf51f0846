"""Add computed columns to a DataFrame. New columns replace existing ones of the same name; the rest pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.llm.arrays import SLICE_BYTES, iter_byte_slices
from skerry.plans.blocks import register_pickle_by_value

_PLACEHOLDER_COLUMN = "_skerry_filler"


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def columns_except(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names of ``frame`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in frame.columns if name.lower() not in excluded]


def row_key(id_col: str, text_col: str) -> Column:
    """Return a 128-bit hash of a row's id and text, either of which may be null."""
    id_string = coalesce(column(id_col).cast("string"), lit(""))
    return unhex(md5(concat_ws(":", id_string, column(text_col).cast("string"))))


def pack_columns(
    frame: DataFrame, drop: Sequence[str] = (), /, **working_cols: Column
) -> DataFrame:
    """Select ``working_cols``, nesting the original columns in the struct ``row`` to avoid name collisions."""
    # Parquet cannot store an empty struct, so always include a placeholder field.
    row = struct(
        lit(True).alias(_PLACEHOLDER_COLUMN), *map(column, columns_except(frame, drop))
    ).alias("row")
    return frame.select(
        row, *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(packed_df: DataFrame, /, **added: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append the ``added`` columns."""
    restored = (
        col("row")[name].alias(name)
        for name in columns_except(
            packed_df.select("row.*"), [_PLACEHOLDER_COLUMN, *added]
        )
    )
    return packed_df.select(
        *restored, *(value.alias(name) for name, value in added.items())
    )


def add_arrow_columns(
    frame: DataFrame,
    function: Callable[..., Sequence],
    input_cols: Sequence[str],
    added: str,
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to the Arrow arrays of ``input_cols`` and append its results with the DDL schema ``added``.

    The first input must be a string or binary column. Each call receives a slice with about ``slice_bytes``
    bytes of that column, or a single row if that row is larger. The columns in ``drop`` are not passed through.
    """
    register_pickle_by_value()
    added_schema = StructType.fromDDL(added)
    passthrough_cols = columns_except(frame, [*added_schema.names, *drop])
    selected_cols = list(dict.fromkeys([*passthrough_cols, *input_cols]))
    # mapInArrow does not support dots in column names, so alias each column to its index.
    input_df = frame.select(
        *(column(name).alias(str(index)) for index, name in enumerate(selected_cols))
    )
    input_indices = [selected_cols.index(name) for name in input_cols]
    map_batches = partial(
        _add_columns_to_batches,
        function,
        input_indices,
        passthrough_cols,
        to_arrow_schema(added_schema),
        slice_bytes,
    )
    return input_df.mapInArrow(
        map_batches,
        StructType([*(frame.schema[name] for name in passthrough_cols), *added_schema]),
    )


def map_slices(
    frame: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``add_arrow_columns``, but ``function`` consumes all columns and may return any number of rows."""
    return add_arrow_columns(
        frame, function, frame.columns, schema, frame.columns, slice_bytes
    )


def _add_columns_to_batches(function, places, kept, added, slice_bytes, batches):
    for batch in batches:
        for row_slice in iter_byte_slices(batch.column(places[0]), slice_bytes):
            chunk = batch[row_slice]
            results = function(*map(chunk.column, places))
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(results, added, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[: len(kept)], *arrays], [*kept, *added.names]
            )
        # Python workers are reused and would otherwise retain the peak memory of every operator they have run.
        pa.default_memory_pool().release_unused()


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
