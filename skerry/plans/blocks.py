"""Run a function over bounded Arrow blocks of each Spark partition."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skerry.plans.limits import SessionLimits

_BLOCK_BYTES = 128 << 20
_OUTPUT_BATCH_ROWS = 20_000

# Indexing and linking a block of ids needs at least ten times the block's size in memory.
_ID_BLOCK_BYTES = 8 << 20


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so it does not have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def map_blocks(
    frame: DataFrame,
    function: Callable[..., pa.Table],
    schema: StructType | str,
    together: Sequence[str] = (),
    block_rows: int | None = None,
    **kwargs: object,
) -> DataFrame:
    """Apply ``function(block, **kwargs)`` to consecutive blocks of every partition.

    Blocks are bounded in rows and bytes, regardless of partition size. Without ``block_rows`` they are
    sized for processing ids, within the session's row limit. Rows of a partition with equal values in the
    ``together`` columns stay in one block; the caller must ensure that those groups are bounded. The function may
    return dictionary-encoded columns, so that a long value repeated on every row is decoded one batch at a time.
    """
    register_pickle_by_value()
    bounds = (
        (block_rows, _BLOCK_BYTES)
        if block_rows
        else (SessionLimits.of(frame.sparkSession).block_rows, _ID_BLOCK_BYTES)
    )
    sorted_df = frame.sortWithinPartitions(*together) if together else frame
    return sorted_df.mapInArrow(
        partial(_apply_to_blocks, partial(function, **kwargs), together, bounds), schema
    )


def _apply_to_blocks(function, together, bounds, batches):
    for block in split_into_blocks(batches, together, *bounds):
        for batch in function(block).to_batches(_OUTPUT_BATCH_ROWS):
            columns = [
                (
                    column.dictionary_decode()
                    if pa.types.is_dictionary(column.type)
                    else column
                )
                for column in batch.columns
            ]
            yield pa.RecordBatch.from_arrays(columns, batch.column_names)
        # Workers are reused, and Arrow's memory pool would otherwise retain freed pages that numpy cannot use.
        pa.default_memory_pool().release_unused()


def split_into_blocks(
    batches: Iterable[pa.RecordBatch],
    together: Sequence[str],
    block_rows: int,
    block_bytes: int = _BLOCK_BYTES,
) -> Iterator[pa.Table]:
    """Buffer batches until a block is full, then split at the next change in the ``together`` columns."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in filter(len, batches):
        if num_rows >= block_rows or num_bytes >= block_bytes:
            split_index = _count_same_key_rows(buffer[-1], batch, together)
            if split_index < len(batch):
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                num_rows = 0
                num_bytes = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        num_rows += len(batch)
        num_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_same_key_rows(
    previous_batch: pa.RecordBatch, batch: pa.RecordBatch, together: Sequence[str]
) -> int:
    if not together:
        return 0
    return reduce(
        pc.and_, (pc.equal(batch[name], previous_batch[name][-1]) for name in together)
    ).true_count
