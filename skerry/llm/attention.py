"""A small causal self-attention network in NumPy that predicts the class of the next token.

Each text is split into blocks of ``STRIDE`` positions. Each block attends over a window made of itself and the
previous block, so windows overlap by half and every position is predicted exactly once, with at least
``STRIDE`` tokens of context where available. All windows of a batch are processed in one batched matmul.

There is a single head, so the key projection is folded into the query projection. Positions are encoded
with a learned relative position bias, and attention is followed by one feed-forward layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skerry.llm.arrays import lengths_to_offsets, spans_to_mask

STRIDE = 16
NUM_EMBEDDINGS = 2048
NUM_CLASSES = 32

_EMBEDDING_DIM = 16
_HIDDEN_DIM = 32
_PARAMETER_SHAPES = {
    "embedding": (NUM_EMBEDDINGS, _EMBEDDING_DIM),
    "query": (_EMBEDDING_DIM, _EMBEDDING_DIM),
    "distance_bias": (2 * STRIDE,),
    "own": (_EMBEDDING_DIM, _HIDDEN_DIM),
    "value": (_EMBEDDING_DIM, _HIDDEN_DIM),
    "output": (_HIDDEN_DIM, NUM_CLASSES),
    "class_bias": (NUM_CLASSES,),
}
_DISTANCES = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
_EMBEDDING_PAIR_INDICES = np.arange(NUM_EMBEDDINGS * _EMBEDDING_DIM // 2).reshape(
    NUM_EMBEDDINGS, -1
)
_MATMUL_CHUNK_ROWS = 128

# Logits are computed in base 2 because exp2 costs half as much as exp.
_BITS_PER_NAT = math.log2(math.e)
_MAX_LOGIT = 25 * _BITS_PER_NAT
_ADAM_BETAS = (0.9, 0.99)


class TokenBlocks(NamedTuple):
    """Tokenized texts, padded and arranged in blocks of ``STRIDE`` positions.

    Attributes:
        inputs: The embedding index of the token before each position, with one extra leading block of context.
        targets: The class of the token at each position.
        is_real: False for the padding at the end of a text's last block.
        opens: Whether each block is the first of its text.
    """

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    opens: np.ndarray

    @classmethod
    def lay_out(
        cls, inputs: np.ndarray, targets: np.ndarray, lengths: np.ndarray
    ) -> TokenBlocks:
        """Pad each text to a whole number of blocks. Texts are given as flat arrays and lengths of at least 1."""
        offsets = lengths_to_offsets(-(-lengths // STRIDE))
        starts = offsets[:-1] * STRIDE
        is_real = spans_to_mask(starts, starts + lengths, offsets[-1] * STRIDE).reshape(
            -1, STRIDE
        )
        blocks = cls(
            np.zeros((offsets[-1] + 1, STRIDE), inputs.dtype),
            np.zeros(is_real.shape, targets.dtype),
            is_real,
            np.zeros(offsets[-1], bool),
        )
        (
            blocks.inputs[1:][is_real],
            blocks.targets[is_real],
            blocks.opens[offsets[:-1]],
        ) = (inputs, targets, True)
        return blocks

    def batches(self, size: int) -> Iterator[TokenBlocks]:
        for start in range(0, len(self.opens), size):
            yield TokenBlocks(
                self.inputs[start : start + size + 1],
                *(field[start : start + size] for field in self[1:]),
            )


class _Activations(NamedTuple):
    """Intermediate values of the forward pass.

    ``attention`` and ``odds`` are unnormalised. ``scale`` is the softmax normalisation factor for
    ``attention`` and has already been applied to ``mixed``.
    """

    tokens: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class AttentionNetwork:
    """A single-head attention model whose weights are named views into one flat parameter vector."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector.astype(np.float32)
        self.weights, start = {}, 0
        for name, shape in _PARAMETER_SHAPES.items():
            self.weights[name] = self.vector[
                start : (start := start + math.prod(shape))
            ].reshape(shape)

    @classmethod
    def untrained(cls, class_priors: np.ndarray) -> AttentionNetwork:
        """Initialise a network that predicts ``class_priors`` for any input."""
        n_params = sum(map(math.prod, _PARAMETER_SHAPES.values()))
        network = cls(
            np.random.default_rng(0).normal(0, _EMBEDDING_DIM**-0.5, n_params)
        )
        network.weights["distance_bias"][:] = -1.5 * np.log(
            np.maximum(np.arange(2 * STRIDE), 1)
        )
        network.weights["output"][:] = 0
        network.weights["class_bias"][:] = np.log(class_priors)
        return network

    def log_probabilities(
        self, blocks: TokenBlocks, batch_blocks: int = 128
    ) -> np.ndarray:
        """Return the natural log probability of the target at each non-padding position."""
        log_probs = []
        for batch in blocks.batches(batch_blocks):
            exp_logits = self._forward(batch).odds
            log_probs.append(
                np.log(
                    exp_logits.ravel()[_flat_target_indices(batch)]
                    / _row_sums(exp_logits).ravel()
                )
            )
        return np.concatenate(log_probs)[blocks.is_real.ravel()]

    def train(
        self, blocks: TokenBlocks, batch_blocks: int, learning_rate: float
    ) -> None:
        """Train for one epoch with Adam, decaying the learning rate linearly to a tenth of its initial value."""
        first_moment, second_moment = np.zeros((2, len(self.vector)), np.float32)
        beta1, beta2 = _ADAM_BETAS
        for step, batch in enumerate(blocks.batches(batch_blocks)):
            gradient = self.gradient(batch)
            # The epsilon keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            gradient += 1e-15
            first_moment *= beta1
            first_moment += gradient
            second_moment *= beta2
            second_moment += np.square(gradient, out=gradient)
            lr_decay = 1 - 0.9 * step * batch_blocks / len(blocks.opens)
            # Bias correction: the total weight accumulated so far by each exponentially decayed sum.
            correction1, correction2 = (
                (1 - beta ** (step + 1)) / (1 - beta) for beta in _ADAM_BETAS
            )
            np.sqrt(np.add(second_moment, 1e-10, out=gradient), out=gradient)
            np.divide(first_moment, gradient, out=gradient)
            gradient *= learning_rate * lr_decay * math.sqrt(correction2) / correction1
            self.vector -= gradient

    def gradient(self, batch: TokenBlocks) -> np.ndarray:
        """Return the gradient of the batch's summed cross-entropy loss, in the same layout as ``vector``."""
        weights = self.weights
        activations = self._forward(batch)
        is_real = batch.is_real.ravel()
        # Backward pass: d_x is the gradient of the loss with respect to x.
        d_logits = activations.odds
        d_logits *= is_real[:, None] / _row_sums(d_logits)
        d_logits.ravel()[_flat_target_indices(batch)] -= is_real
        d_hidden = _chunked_matmul(d_logits, weights["output"].T)
        d_hidden *= activations.hidden > 0
        d_context = _chunked_matmul(d_hidden, weights["value"].T)
        d_context *= activations.scale
        d_scores = _reshape_to_blocks(d_context) @ activations.keys
        d_scores -= _reshape_to_blocks(_row_sums(d_context * activations.mixed))
        d_scores *= activations.attention
        d_queries = (d_scores @ activations.windows).reshape(-1, _EMBEDDING_DIM)
        d_windows = activations.attention.mT @ _reshape_to_blocks(d_context)
        d_windows += d_scores.mT @ (activations.queries * (1 / _BITS_PER_NAT))

        d_embedded = np.zeros((len(batch.inputs), STRIDE, _EMBEDDING_DIM), np.float32)
        d_embedded[:-1] = d_windows[:, :STRIDE]
        d_embedded[1:] += d_windows[:, STRIDE:]
        d_embedded[1:] += _reshape_to_blocks(
            _chunked_matmul(d_hidden, weights["own"].T)
        )
        d_embedded[1:] += _reshape_to_blocks(
            _chunked_matmul(d_queries, weights["query"].T)
        )
        gradient = AttentionNetwork(np.zeros_like(self.vector))
        # View pairs of floats as complex numbers to halve the number of scatter-adds.
        indices = _EMBEDDING_PAIR_INDICES.take(batch.inputs, axis=0).ravel()
        np.add.at(
            gradient.weights["embedding"].view(np.complex64).ravel(),
            indices,
            d_embedded.view(np.complex64).ravel(),
        )
        d_position_bias = _column_sums(d_scores.reshape(len(d_scores), -1))
        np.add.at(
            gradient.weights["distance_bias"], _DISTANCES.ravel(), d_position_bias
        )
        gradient.weights["query"][:] = _transposed_matmul(activations.tokens, d_queries)
        gradient.weights["own"][:] = _transposed_matmul(activations.tokens, d_hidden)
        gradient.weights["value"][:] = _transposed_matmul(activations.mixed, d_hidden)
        gradient.weights["output"][:] = _transposed_matmul(activations.hidden, d_logits)
        gradient.weights["class_bias"][:] = _column_sums(d_logits)
        return gradient.vector

    def _forward(self, batch: TokenBlocks) -> _Activations:
        weights = self.weights
        embedded = weights["embedding"].take(batch.inputs, axis=0)
        windows = np.ndarray(
            (len(batch.opens), 2 * STRIDE, _EMBEDDING_DIM),
            np.float32,
            embedded,
            strides=embedded.strides,
        )
        tokens = embedded[1:].reshape(-1, _EMBEDDING_DIM)
        keys = windows.mT.copy()
        queries = _reshape_to_blocks(
            _chunked_matmul(tokens, _BITS_PER_NAT * weights["query"])
        )
        attention = _clipped_exp2(queries @ keys)
        attention *= np.exp(weights["distance_bias"])[_DISTANCES] * (_DISTANCES >= 0)
        attention[batch.opens, :, :STRIDE] = 0
        scale = (1 / _row_sums(attention)).repeat(_EMBEDDING_DIM, axis=1)
        context = (attention @ windows).reshape(-1, _EMBEDDING_DIM)
        context *= scale
        hidden = _chunked_matmul(tokens, weights["own"])
        hidden += _chunked_matmul(context, weights["value"])
        hidden.clip(0, np.inf, out=hidden)
        logits = _chunked_matmul(hidden, _BITS_PER_NAT * weights["output"])
        _reshape_to_blocks(logits)[:] += np.tile(
            _BITS_PER_NAT * weights["class_bias"], (STRIDE, 1)
        )
        return _Activations(
            tokens,
            windows,
            keys,
            queries,
            attention,
            scale,
            context,
            hidden,
            _clipped_exp2(logits),
        )


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_chunk_rows(rows) @ np.ascontiguousarray(matrix)).reshape(len(rows), -1)


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right``."""
    return (_chunk_rows(left).mT @ _chunk_rows(right)).sum(axis=0)


def _chunk_rows(rows: np.ndarray) -> np.ndarray:
    """Reshape a tall matrix into a stack of short ones, which BLAS multiplies without copying them first."""
    return rows.reshape(-1, math.gcd(len(rows), _MATMUL_CHUNK_ROWS), rows.shape[1])


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), np.float32) @ rows


def _reshape_to_blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, rows.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis into a column vector. For short rows, a matmul is much faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        (values.shape[-1], 1), np.float32
    )


def _clipped_exp2(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _flat_target_indices(batch: TokenBlocks) -> np.ndarray:
    return (
        np.arange(0, batch.targets.size * NUM_CLASSES, NUM_CLASSES)
        + batch.targets.ravel()
    )
