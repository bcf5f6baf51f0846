"""Exact substring deduplication: use suffix arrays to remove long byte strings seen earlier in the corpus.

Suffixes are partitioned into bounded shards by the fingerprints from ``anchors``, so identical windows land
in the same shard. Each task streams a shard's text in corpus order, batch by batch, through a tiered
suffix array index that flags previously seen windows.

Two optimizations reduce shuffle size and skew. A first pass counts the fingerprints, and runs with a unique
fingerprint are filtered out before the shuffle because they cannot match. Runs with a hot fingerprint are
split into individual windows, which are partitioned by a hash of all their bytes.

A corpus position is a ``(doc, place)`` pair. ``place`` packs a byte offset into its lower 32 bits and a hash
of the text (``origin``) into its upper 32 bits. The hash distinguishes different texts with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)

from skerry.llm.anchors import MIN_WINDOW_BYTES, find_fingerprint_runs
from skerry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    spans_to_mask,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    segment_sums,
    find_true_runs,
)
from skerry.llm.columns import (
    add_arrow_columns,
    map_slices,
    pack_columns,
    unpack_columns,
)
from skerry.llm.suffix_levels import SuffixLevels
from skerry.llm.words import hash_strings
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

MATCH_BYTES = 100

_BATCHES_PER_SHARD = 4
_SPAN_COLUMN_NAMES = ["doc", "place", "windows"]
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_COLUMN_NAMES)
_OFFSET_MASK = (1 << 32) - 1

# Cap on the hot fingerprints sent to the tasks. Any beyond the cap only make their shards larger.
_MAX_SPLIT_FINGERPRINTS = 1 << 20


def remove_repeats(
    documents: DataFrame, length: int = MATCH_BYTES, *, shard_runs: int = 1 << 14
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a ``length``-byte substring that also starts earlier.

    Earlier means at a smaller integer ``doc_id``, or at a smaller offset in the same text. Matches are
    computed on the original input, may overlap, and never cross documents. Null text is treated as empty,
    and texts are never truncated. Null ids sort last. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by their hash. Other columns pass
    through unless their names collide with an output column. Empty input produces empty output.
    ``shard_runs`` affects memory use only, not results.

    Returns:
        ``documents`` with ``text`` replaced by ``spans`` (the ``start`` and ``end`` of each removed range),
        ``n_bytes``, ``n_removed`` and ``kept``. ``kept`` is binary because a span may split a character.
    """
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"length must be at least {MIN_WINDOW_BYTES}")
    text = coalesce(col("text").cast("string"), lit(""))
    join_keys = {
        "doc": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "origin": shiftleft(F.hash(text).cast("long"), 32),
    }
    texts = documents.select(
        text.alias("text"), *(expr.alias(name) for name, expr in join_keys.items())
    )
    with Scratch(documents.sparkSession) as scratch:
        fingerprint_stats = _count_fingerprints(texts, length, frequent=4 * shard_runs)
        num_shards = -(-fingerprint_stats.metrics["shared"] // shard_runs) or 1
        chunks_df = _extract_candidate_chunks(
            texts, fingerprint_stats, length
        ).withColumn("shard", pmod(xxhash64("route"), lit(num_shards)))
        sorted_df = (
            chunks_df.drop("route")
            .repartition("shard")
            .sortWithinPartitions("shard", "doc", "place")
        )
        matches_df = sorted_df.mapInArrow(
            partial(_match_shards, length, -(-shard_runs // _BATCHES_PER_SHARD)),
            _SPAN_SCHEMA,
        )
        spans = scratch.keep(scratch.store(_merge_spans(matches_df, length)))
    joined_df = join_skewed(
        pack_columns(documents, **join_keys), spans, list(join_keys), "left"
    )
    with_spans_df = unpack_columns(joined_df, spans=coalesce("spans", array()))
    return add_arrow_columns(
        with_spans_df,
        _remove_spans,
        ["text", "spans"],
        "n_bytes bigint, n_removed bigint, kept binary",
        ["text"],
    )


def _count_fingerprints(texts: DataFrame, length: int, frequent: int) -> StoredFrame:
    """Count the fingerprints and materialize the statistics needed by the second pass.

    If ``doc`` is set, ``mask`` is a bitmap of the unique runs in a group of 64, and ``word`` identifies the
    group's first run. If ``doc`` is null, a non-null ``word`` is a hot fingerprint. The ``shared`` metric
    counts the non-unique runs.
    """
    runs_df = map_slices(
        texts, partial(_list_runs, length), "fingerprint bigint, doc bigint, run bigint"
    )
    counts_df = runs_df.groupBy("fingerprint").agg(
        F.expr("count(1) AS copies"),
        F.expr("IF(count(1) = 1, min(doc), NULL) AS doc"),
        F.expr("min(run) AS run"),
    )
    word_col = F.expr(
        f"CASE WHEN doc IS NOT NULL THEN run & -64 WHEN copies > {frequent} THEN fingerprint END AS word"
    )
    stats_df = counts_df.groupBy("doc", word_col).agg(
        F.expr("bit_or(shiftleft(1L, int(run & 63))) AS mask"),
        F.expr("sum(IF(doc IS NULL, copies, 0)) AS shared"),
    )
    return store(
        stats_df,
        shared="coalesce(sum(shared), 0)",
        frequent="count_if(doc IS NULL AND word IS NOT NULL)",
    )


def _extract_candidate_chunks(
    texts: DataFrame, fingerprint_stats: StoredFrame, length: int
) -> DataFrame:
    """Extract the bytes of each non-unique run, or null if it duplicates an earlier run in the same slice."""
    hot_keys_df = (
        fingerprint_stats.frame.where("doc IS NULL AND word IS NOT NULL")
        .orderBy(desc("shared"), "word")
        .select("word")
    )
    frequent = (
        hot_keys_df.limit(
            min(fingerprint_stats.metrics["frequent"], _MAX_SPLIT_FINGERPRINTS)
        )
        .toArrow()["word"]
        .to_numpy()
    )
    by_text = fingerprint_stats.frame.where("doc IS NOT NULL").groupBy(
        "doc", F.expr(f"word & {~_OFFSET_MASK} AS origin")
    )
    unique_run_masks = store(
        by_text.agg(F.expr("collect_list(struct(word, mask)) AS masks"))
    )
    joined_df = join_skewed(texts, unique_run_masks, ["doc", "origin"], "left").select(
        *texts.columns, "masks"
    )
    # Row order determines which duplicates share a slice, so it must be deterministic across task retries.
    sorted_df = joined_df.sortWithinPartitions("doc", "origin")
    return map_slices(
        sorted_df,
        partial(_extract_chunks, length, frequent),
        f"{_SPAN_SCHEMA}, route bigint, piece binary",
    )


def _merge_spans(matches_df: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``(doc, origin, spans)``.

    Starts and ends are sorted independently; there is a gap wherever the n-th end precedes the next start.
    """
    start_expr = f"int(place & {_OFFSET_MASK})"
    endpoints_expr = (
        "struct(sort_array(spans.start) AS starts, sort_array(spans.end) AS ends)"
    )
    return (
        matches_df.groupBy("doc", F.expr(f"place & {~_OFFSET_MASK} AS origin"))
        .agg(
            F.expr(
                f"collect_set(struct({start_expr} AS start, {start_expr} + int(windows) + {length - 1} AS end)) AS spans"
            )
        )
        .selectExpr("doc", "origin", f"inline(array({endpoints_expr}))")
        .selectExpr(
            "doc",
            "origin",
            "filter(starts, (at, n) -> n = 0 OR at > ends[n - 1]) AS start",
            "filter(ends, (at, n) -> n = size(ends) - 1 OR at < starts[n + 1]) AS end",
        )
        .selectExpr("doc", "origin", "arrays_zip(start, end) AS spans")
    )


def _list_runs(length: int, texts: pa.Array, docs: pa.Array, origins: pa.Array) -> list:
    """List the fingerprint runs. One that may repeat internally gets a null ``doc`` so it never counts as unique."""
    runs = find_fingerprint_runs(*flatten_bytes(texts), length)
    docs = pa.array(docs.to_numpy()[segment_ids(runs.bounds)], mask=runs.may_repeat)
    return [
        runs.fingerprints,
        docs,
        concat_ranges(origins.to_numpy(), np.diff(runs.bounds)),
    ]


def _extract_chunks(
    length: int,
    frequent: np.ndarray,
    texts: pa.Array,
    docs: pa.Array,
    origins: pa.Array,
    masks: pa.Array,
) -> list:
    data, offsets = flatten_bytes(texts)
    runs = find_fingerprint_runs(data, offsets, length)
    origins = origins.to_numpy()
    mask_rows, (mask_starts, bitmaps) = (
        masks.value_parent_indices().to_numpy(),
        masks.flatten().flatten(),
    )
    mask_idx, bit_idx = np.divmod(
        np.flatnonzero(
            np.unpackbits(bitmaps.to_numpy().view(np.uint8), bitorder="little")
        ),
        64,
    )
    is_split = np.isin(runs.fingerprints, frequent)
    chunk_counts = np.where(is_split, runs.windows, 1)
    chunk_counts[
        (runs.bounds[mask_rows] + mask_starts.to_numpy() - origins[mask_rows])[mask_idx]
        + bit_idx
    ] = 0

    starts = concat_ranges(runs.starts, chunk_counts)
    rows = segment_ids(runs.bounds).repeat(chunk_counts)
    is_split = is_split.repeat(chunk_counts)
    window_counts = np.where(is_split, 1, runs.windows.repeat(chunk_counts))
    chunks = _substrings(data, starts, window_counts + length - 1)
    docs, positions = docs.to_numpy()[rows], origins[rows] + starts - offsets[rows]
    first_idx, duplicate_idx = _find_first_occurrences(chunks, docs, positions)
    partition_keys = runs.fingerprints.repeat(chunk_counts)[first_idx]
    chunks = chunks.take(first_idx)
    partition_keys[is_split[first_idx]] = hash_strings(
        chunks.filter(is_split[first_idx])
    ).view(np.int64)

    duplicate_spans = _merge_adjacent_spans(
        docs[duplicate_idx], positions[duplicate_idx], window_counts[duplicate_idx]
    )
    spans = [
        np.append(column[first_idx], duplicates)
        for column, duplicates in zip(
            (docs, positions, window_counts), duplicate_spans, strict=True
        )
    ]
    null_chunks = pa.nulls(len(duplicate_spans[0]), chunks.type)
    return [
        *spans,
        np.append(partition_keys, duplicate_spans[0] ^ duplicate_spans[1]),
        pa.concat_arrays([chunks, null_chunks]),
    ]


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    views = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data))
    return to_binary_array(views.flatten().to_numpy(), lengths_to_offsets(sizes))


def _find_first_occurrences(
    chunks: pa.Array, docs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted row indices of each chunk's first occurrence, and of its duplicates at other positions."""
    codes = chunks.dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions, docs))
    first_idx = order[np.unique(codes[order], return_index=True)[1]]
    return np.sort(first_idx), np.flatnonzero(
        (docs != docs[first_idx[codes]]) | (positions != positions[first_idx[codes]])
    )


def _merge_adjacent_spans(
    docs: np.ndarray, positions: np.ndarray, window_counts: np.ndarray
) -> list[np.ndarray]:
    """Merge contiguous spans within each document."""
    order = np.lexsort((positions, docs))
    docs = docs[order]
    positions = positions[order]
    window_counts = window_counts[order]
    is_start = np.ones(len(docs), bool)
    is_start[1:] = (docs[1:] != docs[:-1]) | (
        positions[1:] != positions[:-1] + window_counts[:-1]
    )
    return [
        docs[is_start],
        positions[is_start],
        np.add.reduceat(window_counts, np.flatnonzero(is_start)),
    ]


def _match_shards(
    length: int, batch_runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. Input chunks must be sorted by shard and position."""
    current_shard = index = None
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(_SPAN_COLUMN_NAMES)
        batch = batch.drop_null()
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard, (start, end) in zip(shards, pairwise([*starts, len(batch)])):
            if shard != current_shard:
                current_shard, index = shard, SuffixLevels(length)
            shard_batch = batch[start:end]
            docs, positions, window_counts = _get_span_arrays(shard_batch)
            first_idx, duplicate_idx = _find_first_occurrences(
                shard_batch["piece"], docs, positions
            )
            yield pa.record_batch(
                _merge_adjacent_spans(
                    docs[duplicate_idx],
                    positions[duplicate_idx],
                    window_counts[duplicate_idx],
                ),
                _SPAN_COLUMN_NAMES,
            )
            for offset in range(0, len(first_idx), batch_runs):
                yield _match_batch(
                    index, shard_batch.take(first_idx[offset : offset + batch_runs])
                )


def _match_batch(index: SuffixLevels, batch: pa.RecordBatch) -> pa.RecordBatch:
    docs, positions, window_counts = _get_span_arrays(batch)
    offsets = lengths_to_offsets(window_counts)
    starts, ends = find_true_runs(index.add(batch["piece"]), offsets)
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = _merge_adjacent_spans(
        docs[chunk_idx],
        positions[chunk_idx] + starts - offsets[chunk_idx],
        ends - starts,
    )
    return pa.record_batch(spans, _SPAN_COLUMN_NAMES)


def _get_span_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in _SPAN_COLUMN_NAMES]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    data, offsets = flatten_bytes(texts)
    span_offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    starts, ends = (
        endpoints.to_numpy() + offsets[segment_ids(span_offsets)]
        for endpoints in spans.flatten().flatten()
    )
    removed_counts = segment_sums(ends - starts, span_offsets)
    deduplicated = to_binary_array(
        data[~spans_to_mask(starts, ends, len(data))],
        offsets - lengths_to_offsets(removed_counts),
    )
    return [np.diff(offsets), removed_counts, deduplicated]
