"""Find and remove passages of benchmark items in training documents.

The normalised items are indexed in a generalised suffix automaton, through which tasks stream the documents'
words. The benchmark is hash-partitioned into shards of bounded size, and each shard takes one pass over the
texts, so both the automaton and its input fit in memory. All passes but the last materialise only their
hits, which are joined back once. With a single shard, no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    lit,
    md5,
    unhex,
)

from skerry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    spans_to_mask,
    flatten_bytes,
    flatten_values,
    to_list_array,
    segment_ids,
)
from skerry.llm.automaton import SuffixAutomaton
from skerry.llm.columns import add_arrow_columns, column, pack_columns, unpack_columns
from skerry.llm.words import NOT_ALPHANUMERIC, split_words, find_word_spans
from skerry.plans.frames import union_all
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import join_skewed

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5

_MATCH_COLUMN_TYPES = {"hit_words": "array<int>", "item_ids": "array<string>"}
_SCAN_SCHEMA = "hit_words array<int>, item_ids array<string>, n_words bigint"
_RESULT_SCHEMA = f"{_SCAN_SCHEMA}, n_hit bigint, rejected boolean, clean_text string"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag and remove passages that match ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and empty
    texts have no words, so such items match nothing and such documents are clean. Texts are never truncated,
    and each row is scanned independently. Items with a null id produce hits but are omitted from ``item_ids``,
    which is deduplicated. An empty benchmark leaves all documents clean, and an empty ``documents`` returns
    no rows.

    Args:
        documents: The documents to scan. Columns pass through unless an output column has the same name.
        benchmark: The benchmark items, as ``(item_id, text)``.
        text: The column of ``documents`` to scan.
        window: The minimum number of consecutive matching words to remove.
        max_coverage: The fraction of hit words above which the whole document is rejected.
        shard_bytes: The approximate size of the benchmark text indexed by one automaton.

    Returns:
        ``documents`` with ``hit_words`` (zero-based positions), ``item_ids`` (sorted strings), ``n_words``,
        ``n_hit``, ``rejected`` and ``clean_text``: the text without its runs of hit words, null if rejected.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with Scratch(documents.sparkSession) as scratch:
        items = scratch.store(
            benchmark.selectExpr(
                "string(item_id) AS item_id", "string(text) AS text"
            ).distinct()
        )
        num_shards = max(1, -(-items.size_bytes // shard_bytes))
        *earlier_shards, last_shard = (
            items.frame.where(f"pmod(xxhash64(item_id, text), {num_shards}) = {n}")
            for n in range(num_shards)
        )
        if earlier_shards:
            hits = scratch.keep(
                _find_hits_by_text(
                    documents.select(column(text).alias("text")), earlier_shards, window
                )
            )
            joined_df = join_skewed(
                pack_columns(documents, key=_key(text)), hits, "key", "left"
            )
            with_hits_df = unpack_columns(
                joined_df, **{name: col(name) for name in _MATCH_COLUMN_TYPES}
            )
        else:
            with_hits_df = _add_null_match_columns(documents)
        scan = _build_scanner(last_shard, window)
    return add_arrow_columns(
        with_hits_df,
        partial(_scan_and_clean, scan, max_coverage),
        [text, *_MATCH_COLUMN_TYPES],
        _RESULT_SCHEMA,
    )


def _find_hits_by_text(
    texts: DataFrame, shards: Iterable[DataFrame], window: int
) -> StoredFrame:
    """Return ``(key, hit_words, item_ids)`` for each distinct text that matches at least one shard."""
    keyed_df = _add_null_match_columns(texts.withColumn("key", _key("text")))
    hit_dfs = []
    with Scratch(texts.sparkSession) as scratch:
        for shard in shards:
            scanned_df = add_arrow_columns(
                keyed_df,
                _build_scanner(shard, window),
                ["text", *_MATCH_COLUMN_TYPES],
                _SCAN_SCHEMA,
                ["text"],
            )
            hit_dfs.append(
                scratch.store(
                    scanned_df.where("size(hit_words) > 0").drop("n_words").distinct()
                ).frame
            )
        agg_exprs = (
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in _MATCH_COLUMN_TYPES
        )
        return scratch.keep(
            scratch.store(union_all(hit_dfs).groupBy("key").agg(*agg_exprs))
        )


def _key(text_col: str) -> Column:
    return unhex(md5(column(text_col)))


def _add_null_match_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in _MATCH_COLUMN_TYPES.items()
        }
    )


def _build_scanner(shard: DataFrame, window: int) -> partial:
    """Build the automaton for one benchmark shard and return ``_scan`` bound to it."""
    items = shard.toArrow()
    automaton = SuffixAutomaton.build(
        *split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC), window
    )
    return partial(_scan, automaton, items["item_id"].combine_chunks())


def _scan(
    automaton: SuffixAutomaton,
    item_ids: pa.Array,
    texts: pa.Array,
    known_hits: pa.Array,
    known_items: pa.Array,
) -> list:
    """Scan ``texts`` with one automaton and merge its hits with those from earlier shards."""
    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    is_hit = np.zeros(len(words), bool)
    positions, position_offsets = flatten_values(known_hits)
    is_hit[positions + offsets[segment_ids(position_offsets)]] = True
    rows = [pc.list_parent_indices(known_items).to_numpy()]
    ids = [known_items.flatten().cast(pa.string())]
    for ends, lengths, window_ids in automaton.find_windows(words, offsets):
        for lookback in range(lengths.max(initial=0)):
            is_hit[ends[lengths > lookback] - lookback] = True
        hit_rows, window_ids = np.unique(
            [np.searchsorted(offsets, ends, "right") - 1, window_ids], axis=1
        )
        counts, item_indices = automaton.items_of(window_ids)
        rows.append(np.repeat(hit_rows, counts))
        ids.append(item_ids.take(item_indices).cast(pa.string()))

    matches = pa.table(
        {"row": np.concatenate(rows), "id": pa.concat_arrays(ids)}
    ).drop_null()
    matches = matches.group_by(["row", "id"], use_threads=False).aggregate([])
    matches = matches.sort_by([("row", "ascending"), ("id", "ascending")])
    hits = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hits, offsets)
    return [
        to_list_array(hits - offsets[segment_ids(hit_offsets)], hit_offsets),
        to_list_array(
            matches["id"].combine_chunks(),
            np.searchsorted(matches["row"].to_numpy(), np.arange(len(offsets))),
        ),
        np.diff(offsets),
    ]


def _scan_and_clean(
    scan: partial, max_coverage: float, texts: pa.Array, *known: pa.Array
) -> list:
    hit_words, item_ids, n_words = scan(texts, *known)
    n_hit = hit_words.value_lengths().to_numpy()
    rejected = n_hit / np.maximum(n_words, 1) > max_coverage
    texts = texts.cast(pa.string())
    needs_cleaning = pa.array((n_hit > 0) & ~rejected)
    cleaned = pc.replace_with_mask(
        texts,
        needs_cleaning,
        _remove_hit_words(
            texts.filter(needs_cleaning), hit_words.filter(needs_cleaning)
        ),
    )
    return [
        hit_words,
        item_ids,
        n_words,
        n_hit,
        rejected,
        pc.if_else(rejected, None, cleaned),
    ]


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    """Remove each run of consecutive hit words, including the separators between them."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_spans(data, offsets, NOT_ALPHANUMERIC)
    positions, position_offsets = flatten_values(hit_words)
    rows = segment_ids(position_offsets)
    hits = positions + np.searchsorted(starts, offsets)[rows]
    starts, ends = starts[hits], ends[hits]
    adjacent = np.flatnonzero((np.diff(hits) == 1) & (np.diff(rows) == 0))
    ends[adjacent] = starts[adjacent + 1]
    removed_bytes = lengths_to_offsets(ends - starts)[position_offsets]
    return to_binary_array(
        data[~spans_to_mask(starts, ends, len(data))], offsets - removed_bytes
    ).cast(pa.string())
