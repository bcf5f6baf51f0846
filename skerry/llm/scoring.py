"""Train a causal self-attention language model on the subword ids of a corpus, and score texts with it.

Each text is split into lowercased words, which are BPE-encoded with a leading space and followed by one
end-of-text (EOS) token. The output layer is class-factored: the ``attention`` network predicts the next
token's class, and the token's probability within that class comes from bigram counts. Both levels are
trained on every training token.

Training runs in a few phases over disjoint, increasingly large subsets of the corpus. In each phase, every
bounded shard runs Adam from the current parameters in its own task, and Spark averages the results. Shard
assignment depends only on the training texts, so partitioning and task retries do not affect the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skerry.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from skerry.llm.attention import (
    NUM_CLASSES,
    NUM_EMBEDDINGS,
    STRIDE,
    TokenBlocks,
    AttentionNetwork,
)
from skerry.llm.bpe import Tokenizer
from skerry.llm.columns import add_arrow_columns, map_slices
from skerry.llm.words import WordReader, EncodedWords, read_words

_SUBWORD_DTYPE = np.dtype("<u2")
_SMOOTHING = 0.05

# Weight of the within-class unigram prior, as a bigram pseudo-count for each preceding token.
_PRIOR_PAIRS = 4


class _TrainingPhase(NamedTuple):
    """A phase's hash buckets (``lots``, out of ``_NUM_BUCKETS``), batch size and learning rate."""

    lots: range
    batch_blocks: int
    rate: float


_NUM_BUCKETS = 64
_TRAINING_PHASES = (
    _TrainingPhase(range(2), 32, 0.02),
    _TrainingPhase(range(2, 12), 64, 0.01),
    _TrainingPhase(range(12, _NUM_BUCKETS), 128, 0.005),
)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables indexed by subword id. The last id is EOS.

    Attributes:
        rows: Embedding row. Frequent ids have their own; rare ids share one per class.
        classes: Output class. EOS has its own, and word-initial ids never share one with continuation ids.
        log_shares: Natural log of the id's unigram probability within its class.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, starts_word: np.ndarray) -> Vocabulary:
        """Bin the ids by frequency into classes of roughly equal probability mass."""
        order = np.argsort(-counts, kind="stable")
        subwords = order[order < len(starts_word)]
        classes = np.full(len(counts), NUM_CLASSES - 1, np.uint8)
        for is_start, class_ids in (
            (True, range(NUM_CLASSES // 2)),
            (False, range(NUM_CLASSES // 2, NUM_CLASSES - 1)),
        ):
            remaining = subwords[starts_word[subwords] == is_start]
            for class_id in class_ids:
                classes[remaining] = class_id
                target_mass = counts[remaining].sum() / (class_ids.stop - class_id)
                remaining = remaining[
                    max(1, np.searchsorted(np.cumsum(counts[remaining]), target_mass)) :
                ]
        embedding_rows = classes.astype(np.uint16)
        frequent_ids = order[: NUM_EMBEDDINGS - NUM_CLASSES]
        embedding_rows[frequent_ids] = NUM_CLASSES + np.arange(len(frequent_ids))
        return cls(
            embedding_rows,
            classes,
            np.log(counts / np.bincount(classes, counts)[classes]),
        )

    def lay_out(self, subwords: pa.Array) -> tuple[np.ndarray, np.ndarray, TokenBlocks]:
        """Return the ids with EOS appended to each text, the text offsets, and the network's input blocks."""
        data, offsets = flatten_bytes(subwords)
        offsets = offsets // _SUBWORD_DTYPE.itemsize
        ids = np.insert(data.view(_SUBWORD_DTYPE), offsets[1:], len(self.rows) - 1)
        lengths = np.diff(offsets) + 1
        # Shift right by one, so that EOS precedes the first token of each text.
        inputs = np.roll(self.rows.take(ids), 1)
        return (
            ids,
            lengths_to_offsets(lengths),
            TokenBlocks.lay_out(inputs, self.classes.take(ids), lengths),
        )

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """Map each id from ``lay_out`` to its flat index in the (previous row, current row) bigram matrix."""
        embedding_rows = self.rows.astype(np.int32).take(ids)
        return np.roll(embedding_rows, 1) * NUM_EMBEDDINGS + embedding_rows

    def log_lifts(self, bigram_counts: np.ndarray) -> np.ndarray:
        """For each bigram index from ``pairs``, return the adjustment to the second token's ``log_shares``."""
        counts = bigram_counts.reshape(NUM_EMBEDDINGS, NUM_EMBEDDINGS)
        class_membership = np.zeros((NUM_EMBEDDINGS, NUM_CLASSES), np.float32)
        class_membership[self.rows, self.classes] = 1
        row_probs = np.bincount(
            self.rows, np.exp(self.log_shares), NUM_EMBEDDINGS
        ).astype(np.float32)
        scaled_counts = counts / np.where(row_probs > 0, row_probs, 1)
        return np.log(
            (scaled_counts + _PRIOR_PAIRS)
            / (counts @ class_membership @ class_membership.T + _PRIOR_PAIRS)
        ).ravel()


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. Its size is independent of the corpus size."""

    vocabulary: Vocabulary
    parameters: np.ndarray
    log_lifts: np.ndarray


def to_subwords(
    documents: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Replace ``text_col`` with ``subwords``, its token ids as 16-bit integers.

    Materialize the result before training, which reads it multiple times.
    """
    return read_words(documents, text_col, subword_reader(tokenizer))


def subword_reader(tokenizer: Tokenizer) -> WordReader:
    """Return the reader behind ``to_subwords``, for use in a single pass shared with other readers."""
    if tokenizer.size > np.iinfo(_SUBWORD_DTYPE).max:
        raise ValueError("The tokenizer's ids do not fit in 16 bits")
    return WordReader(partial(_encode_words, tokenizer), "subwords binary")


def fit_attention(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    epochs: int = 1,
    shard_tokens: int = 4_000_000,
) -> AttentionModel:
    """Train on all ``(doc_id, subwords)`` rows for ``epochs`` epochs. Empty input produces a uniform model."""
    train_df = encoded_df.selectExpr("subwords", "xxhash64(doc_id, subwords) AS draw")
    train_df = train_df.selectExpr("*", f"pmod(draw, {_NUM_BUCKETS}) AS lot")
    counts_df = map_slices(
        train_df.select("subwords", "lot"),
        partial(_count_ids, tokenizer.size),
        "cell int, value bigint",
    )
    totals = _sum_to_dense_vector(counts_df, _NUM_BUCKETS + tokenizer.size + 1)
    tokens_per_bucket = totals[:_NUM_BUCKETS]
    counts = totals[_NUM_BUCKETS:] + _SMOOTHING
    starts_word = pc.starts_with(tokenizer.tokens[:-1], " ").to_numpy(
        zero_copy_only=False
    )
    vocabulary = Vocabulary.from_counts(counts, starts_word)
    class_priors = (
        np.bincount(vocabulary.classes, counts, NUM_CLASSES).clip(_SMOOTHING)
        / counts.sum()
    )
    parameters = AttentionNetwork.untrained(class_priors).vector
    bigram_counts = np.zeros(NUM_EMBEDDINGS * NUM_EMBEDDINGS, np.float32)

    for phase in _TRAINING_PHASES * epochs:
        if num_shards := math.ceil(tokens_per_bucket[phase.lots].sum() / shard_tokens):
            phase_df = train_df.where(col("lot").isin(*phase.lots))
            parameters, phase_bigram_counts = _train_phase(
                phase_df, vocabulary, parameters, phase, num_shards
            )
            bigram_counts += phase_bigram_counts / epochs
    return AttentionModel(vocabulary, parameters, vocabulary.log_lifts(bigram_counts))


def score_attention(encoded_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace ``subwords`` with ``n_subwords`` (including EOS) and ``score``, the log10 probability.

    Null or empty text is scored as EOS alone. Texts are never truncated, and rows are scored independently,
    so identical texts get identical scores. Other columns pass through unless their names collide with an
    output column. Empty input produces empty output.
    """
    return add_arrow_columns(
        encoded_df,
        partial(_score, model),
        ["subwords"],
        "n_subwords bigint, score double",
        ["subwords"],
    )


def _train_phase(
    df: DataFrame,
    vocabulary: Vocabulary,
    parameters: np.ndarray,
    phase: _TrainingPhase,
    num_shards: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train each shard and return the token-weighted mean of the parameters and the total bigram counts."""

    def train_shard(shard: pa.Table) -> pa.Table:
        network = AttentionNetwork(parameters)
        ids, _, blocks = vocabulary.lay_out(
            shard.sort_by("draw")["subwords"].combine_chunks()
        )
        network.train(blocks, phase.batch_blocks, phase.rate)
        bigrams, counts = np.unique(vocabulary.pairs(ids), return_counts=True)
        indices = np.append(np.arange(len(parameters)), len(parameters) + bigrams)
        return pa.table(
            {
                "cell": indices,
                "value": np.append(len(ids) * network.vector.astype(float), counts),
            }
        )

    sharded_df = df.selectExpr(
        "subwords", "draw", f"pmod(hash(draw), {num_shards}) AS shard"
    )
    trained_df = (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell bigint, value double")
    )
    weighted_sum, bigram_counts = np.split(
        _sum_to_dense_vector(
            trained_df, len(parameters) + NUM_EMBEDDINGS * NUM_EMBEDDINGS
        ),
        [len(parameters)],
    )
    return (weighted_sum / bigram_counts.sum()).astype(np.float32), bigram_counts


def _sum_to_dense_vector(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse ``(cell, value)`` entries into a dense vector of length ``size``."""
    totals = entries_df.groupBy("cell").agg(expr("sum(value) AS value")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["value"].to_numpy(), size)


def _encode_words(tokenizer: Tokenizer, words: EncodedWords) -> list:
    word_bytes, byte_offsets = flatten_bytes(words.distinct)
    prefixed_words = to_binary_array(
        np.insert(word_bytes, byte_offsets[:-1], ord(" ")),
        byte_offsets + np.arange(len(byte_offsets)),
    )
    ids, id_offsets = tokenizer.encode(prefixed_words)
    data, word_offsets = flatten_bytes(
        to_binary_array(ids.astype(_SUBWORD_DTYPE), id_offsets).take(words.codes)
    )
    return [to_binary_array(data, word_offsets[words.bounds])]


def _count_ids(end: int, subwords: pa.Array, lots: pa.Array) -> list:
    """Return a sparse vector of the padded token count per bucket, followed by the count per token id."""
    data, offsets = flatten_bytes(subwords)
    counts = np.pad(
        np.bincount(data.view(_SUBWORD_DTYPE), minlength=end + 1), (_NUM_BUCKETS, 0)
    )
    counts[-1] = len(subwords)
    np.add.at(
        counts, lots.to_numpy(), np.diff(offsets) // _SUBWORD_DTYPE.itemsize + STRIDE
    )
    return [np.flatnonzero(counts), counts[counts > 0]]


def _score(model: AttentionModel, subwords: pa.Array) -> list:
    ids, offsets, blocks = model.vocabulary.lay_out(subwords)
    log_probs = AttentionNetwork(model.parameters).log_probabilities(
        blocks
    ) + model.vocabulary.log_shares.take(ids)
    log_probs += model.log_lifts.take(model.vocabulary.pairs(ids))
    return [np.diff(offsets), np.add.reduceat(log_probs, offsets[:-1]) / math.log(10)]
