"""Reference and invariant tests for the attention model, and brute-force tests for the unigram model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from skerry.llm.attention import (
    NUM_CLASSES,
    NUM_EMBEDDINGS,
    STRIDE,
    TokenBlocks,
    AttentionNetwork,
)
from skerry.llm.scoring import Vocabulary, fit_attention, score_attention, to_subwords
from skerry.llm.unigram import fit_unigrams, score_unigrams
from tests.helpers import rows_by_key, shuffled
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words_of


@pytest.fixture
def network():
    num_params = len(AttentionNetwork.untrained(np.ones(NUM_CLASSES)).vector)
    return AttentionNetwork(np.random.default_rng(1).normal(0, 0.4, num_params))


def random_texts(lengths):
    inputs, targets = np.random.default_rng(2).integers(
        0, NUM_CLASSES, (2, sum(lengths))
    )
    return inputs, targets, TokenBlocks.lay_out(inputs, targets, np.array(lengths))


def predict_one(weights, inputs):
    """Return the log probabilities at the last position, using the current and previous blocks as context."""
    context = weights["embedding"][
        inputs[max(0, (len(inputs) - 1) // STRIDE - 1) * STRIDE :]
    ]
    attention = np.exp(
        context @ (context[-1] @ weights["query"])
        + weights["distance_bias"][: len(context)][::-1]
    )
    hidden = np.maximum(
        0,
        context[-1] @ weights["own"]
        + attention / attention.sum() @ context @ weights["value"],
    )
    logits = hidden @ weights["output"] + weights["class_bias"]
    return logits - np.log(np.exp(logits).sum())


def test_scores_each_token_once_with_causal_attention_within_its_document(network):
    lengths = [1, STRIDE, STRIDE + 1, 5 * STRIDE - 3, 2]
    inputs, targets, blocks = random_texts(lengths)
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    expected = [
        predict_one(network.weights, inputs[start : pos + 1])[targets[pos]]
        for pos, start in enumerate(starts)
    ]
    assert network.log_probabilities(blocks, batch_blocks=3) == pytest.approx(
        expected, abs=1e-4
    )


def test_gradient_matches_finite_differences(network):
    blocks, epsilon = random_texts([7, 40])[2], 2e-3
    for name, gradient in AttentionNetwork(network.gradient(blocks)).weights.items():
        losses = []
        for sign in (1, -1):
            perturbed = AttentionNetwork(network.vector)
            perturbed.weights[name] += (
                sign * epsilon * gradient / np.linalg.norm(gradient)
            )
            losses.append(-perturbed.log_probabilities(blocks).sum(dtype=float))
        assert (losses[0] - losses[1]) / (2 * epsilon) == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        ), name


def test_attention_learns_delayed_copy_task():
    inputs = np.random.default_rng(3).integers(0, 8, 200_000)
    blocks = TokenBlocks.lay_out(inputs, np.roll(inputs, 3), np.array([len(inputs)]))
    network = AttentionNetwork.untrained(np.full(NUM_CLASSES, 1 / NUM_CLASSES))
    network.train(blocks, 32, 0.02)
    assert network.log_probabilities(blocks).mean() > -0.2


def test_unseen_texts_score_above_shuffled_texts_regardless_of_partitioning(
    corpus, scratch, tokenizer
):
    rng = random.Random(0)
    word_slots = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "fox"],
        ["sees", "likes"],
        ["me", "you"],
    ]
    texts = [" ".join(rng.choice(slot) for slot in word_slots * 40) for _ in range(300)]
    train_df = scratch.store(to_subwords(corpus(texts[10:]), tokenizer)).frame
    model, repartitioned_model = (
        fit_attention(df, tokenizer, shard_tokens=20_000)
        for df in (train_df, train_df.repartition(5))
    )
    assert model.parameters == pytest.approx(repartitioned_model.parameters, abs=1e-4)
    assert np.bincount(
        model.vocabulary.classes, np.exp(model.vocabulary.log_shares)
    ) == pytest.approx(1)

    eval_texts = (
        texts[:10]
        + [" ".join(shuffled(text.split())) for text in texts[:10]]
        + [texts[0].upper(), None, " \n"]
    )
    scores = rows_by_key(
        score_attention(to_subwords(corpus(eval_texts), tokenizer), model).select(
            "doc_id", "score"
        )
    )
    assert all(scores[doc_id] > 0.75 * scores[doc_id + 10] for doc_id in range(10))
    assert scores[20] == pytest.approx(scores[0]) and scores[21] == pytest.approx(
        scores[22]
    )


def test_within_class_probabilities_depend_on_previous_token_and_sum_to_one():
    vocab_size = 2 * NUM_EMBEDDINGS
    token_ids = np.append(
        np.random.default_rng(4).zipf(1.2, 50_000) % vocab_size, np.tile([300, 302], 50)
    )
    vocabulary = Vocabulary.from_counts(
        np.bincount(token_ids, minlength=vocab_size + 1) + 0.05,
        np.arange(vocab_size) % 2 == 0,
    )
    log_lifts = vocabulary.log_lifts(
        np.bincount(
            vocabulary.pairs(token_ids), minlength=NUM_EMBEDDINGS * NUM_EMBEDDINGS
        )
    )

    def get_conditional_probs(prev_token):
        interleaved_ids = np.column_stack(
            [np.full(vocab_size + 1, prev_token), np.arange(vocab_size + 1)]
        ).ravel()
        return np.exp(
            vocabulary.log_shares + log_lifts[vocabulary.pairs(interleaved_ids)[1::2]]
        )

    for prev_token in (1, 300, vocab_size - 1, vocab_size):
        assert np.bincount(
            vocabulary.classes, get_conditional_probs(prev_token)
        ) == pytest.approx(1, rel=1e-5)
    assert get_conditional_probs(300)[302] > 0.8 > 0.2 > get_conditional_probs(1)[302]


def test_model_fit_on_empty_corpus_predicts_uniform_distribution(
    corpus, tokenizer, check_columns
):
    model = fit_attention(to_subwords(corpus([]), tokenizer), tokenizer)
    scores = rows_by_key(
        score_attention(
            to_subwords(
                corpus([*EDGE_CASE_TEXTS, generate_text(300_000, 1)]), tokenizer
            ),
            model,
        )
    )
    for num_tokens, score in scores.values():
        assert score == pytest.approx(
            -num_tokens * math.log10(tokenizer.size + 1), rel=1e-4
        )
    check_columns(
        lambda df: score_attention(to_subwords(df, tokenizer), model),
        corpus(EDGE_CASE_TEXTS),
        "score",
    )


@pytest.mark.parametrize("frequent_words", [3, 1000])
def test_unigram_scores_match_brute_force(corpus, frequent_words):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200, 1),
        generate_text(200, 1),
        generate_text(30_000, 2),
        generate_text(50, 3, "de"),
        "A É",
    ]
    model = fit_unigrams(corpus(texts[:-2]))
    counts = Counter(token for text in texts[:-2] for token in [*words_of(text), None])
    actual = rows_by_key(
        score_unigrams(corpus(texts), model, frequent_words=frequent_words)
    )
    assert model.tokens == counts.total()
    for doc_id, tokens in enumerate([*words_of(text), None] for text in texts):
        score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert actual[doc_id] == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(score),
        )


def test_unigram_scoring_handles_extra_columns_and_empty_tables(corpus, check_columns):
    check_columns(
        lambda df: score_unigrams(df, fit_unigrams(df)),
        corpus(EDGE_CASE_TEXTS),
        "base_score",
    )
