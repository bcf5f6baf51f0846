"""A word unigram model with add-one smoothing, the baseline for scoring texts.

The word count table grows with the corpus. A fixed number of the most frequent words is sent to the tasks,
so most tokens, including all hot keys, are scored map-side. The remaining words are joined with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from skerry.llm.arrays import to_list_array
from skerry.llm.columns import column, map_slices, pack_columns, unpack_columns
from skerry.llm.words import WORD_SLICE_BYTES, WordReader, EncodedWords, read_words
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

FREQUENT_WORDS = 250_000


@dataclass(frozen=True)
class UnigramModel:
    """A table of ``(word, count)`` rows, where the empty word is the end-of-text (EOS) token."""

    counts: StoredFrame

    @property
    def tokens(self) -> int:
        """The number of training tokens, including EOS."""
        return self.counts.metrics["tokens"]


def fit_unigrams(documents: DataFrame, text_col: str = "text") -> UnigramModel:
    """Count all words, plus one EOS per row. Text is split on ASCII whitespace and only A-Z is lowercased."""
    partial_counts_df = map_slices(
        documents.select(column(text_col)),
        _count_words,
        "word binary, count bigint",
        WORD_SLICE_BYTES,
    )
    counts_df = partial_counts_df.groupBy("word").agg(expr("sum(count) AS count"))
    eos_count_expr = "coalesce(max(IF(word = X'', count, 0)), 0)"
    return UnigramModel(
        store(counts_df, tokens="coalesce(sum(count), 0)", ends=eos_count_expr)
    )


def score_unigrams(
    documents: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    *,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Replace ``text_col`` with ``n_tokens``, ``n_known`` (seen in training) and ``base_score``, a log10 probability.

    Null or empty text is scored as EOS alone. Texts are never truncated, and rows are scored independently.
    A model trained on no rows scores 0. Other columns pass through unless their names collide with an output
    column. Empty input produces empty output. ``frequent_words`` affects the query plan only, not results.
    """
    partial_scores_df = read_words(
        pack_columns(documents, [text_col], text=column(text_col)),
        "text",
        frequent_word_reader(model, frequent_words),
    )
    with_ids_df = store(
        partial_scores_df.withColumn("serial", monotonically_increasing_id())
    ).frame
    scored_df = with_ids_df.join(
        finalize_unigram_scores(with_ids_df, model).lookup(), "serial"
    )
    return unpack_columns(
        scored_df, **{name: col(name) for name in ("n_tokens", "n_known", "base_score")}
    )


def frequent_word_reader(
    model: UnigramModel, frequent_words: int = FREQUENT_WORDS
) -> WordReader:
    """Return a reader that scores each text's frequent words and lists the rest (step 1 of ``score_unigrams``)."""
    top_words = (
        model.counts.frame.where("count > 1")
        .orderBy(desc("count"), "word")
        .limit(frequent_words)
        .toArrow()
    )
    score_fn = partial(
        _score_frequent_words,
        top_words["word"].combine_chunks(),
        np.log10(top_words["count"].to_numpy() + 1),
    )
    return WordReader(
        score_fn, "words bigint, mass double, n_rare bigint, rare array<binary>"
    )


def finalize_unigram_scores(
    partial_scores_df: DataFrame, model: UnigramModel
) -> StoredFrame:
    """Score the rare words and return ``(serial, n_tokens, n_known, base_score)`` (step 2 of ``score_unigrams``).

    ``partial_scores_df`` must be materialized and have a unique ``serial`` per row.
    """
    matched_df = join_skewed(
        partial_scores_df.selectExpr("serial", "explode(rare) AS word"),
        model.counts,
        "word",
    )
    rare_totals_df = matched_df.groupBy("serial").agg(
        expr("count(1) AS found"), expr("sum(log10(count + 1)) AS rare_mass")
    )
    eos_log_count = math.log10(model.counts.metrics["ends"] + 1)
    log_normaliser = math.log10(model.tokens + model.counts.rows + 1)
    scores_df = partial_scores_df.join(rare_totals_df, "serial", "left").selectExpr(
        "serial",
        "words + 1 AS n_tokens",
        f"words - n_rare + coalesce(found, 0) + {int(eos_log_count > 0)} AS n_known",
        f"mass + coalesce(rare_mass, 0) + {eos_log_count}D - (words + 1) * {log_normaliser}D AS base_score",
    )
    return store(scores_df)


def _count_words(texts: pa.Array) -> list:
    words = EncodedWords.of(texts)
    tokens = pa.concat_arrays([words.distinct, pa.array([b""], words.distinct.type)])
    return [tokens, np.append(np.bincount(words.codes), len(texts))]


def _score_frequent_words(
    frequent: pa.Array, masses: np.ndarray, words: EncodedWords
) -> list:
    lookup_idx = (
        pc.index_in(words.distinct, frequent.cast(words.distinct.type))
        .fill_null(-1)
        .to_numpy()
    )
    # Rare words are scored later, so they contribute zero here, as does the padding after the last text.
    log_counts = np.zeros(len(words.codes) + 1)
    log_counts[:-1] = np.append(masses, 0.0)[lookup_idx][words.codes]
    rare_idx = np.flatnonzero(log_counts[:-1] == 0)
    lengths = np.diff(words.bounds)
    rare_offsets = np.searchsorted(rare_idx, words.bounds)
    rare_words = to_list_array(words.distinct.take(words.codes[rare_idx]), rare_offsets)
    return [
        lengths,
        np.add.reduceat(log_counts, words.bounds[:-1]) * (lengths > 0),
        np.diff(rare_offsets),
        rare_words,
    ]
