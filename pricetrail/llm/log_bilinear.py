"""A log-bilinear language model in NumPy, trained with noise-contrastive estimation (NCE).

The context embeddings are linearly projected to a predicted embedding, whose dot product with a
token's output embedding is that token's score (Mnih and Teh, "A fast and simple algorithm for
training neural probabilistic language models", 2012). Tokens are split into equal-sized classes by
ID, so exact probabilities need one softmax over the classes and one within a class.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pricetrail.llm.linear import sigmoid
from pricetrail.llm.text import RaggedArray

_BATCH_TOKENS = 8192
_NOISE_SAMPLES = 8
_NOISE_GROUP_SIZE = 32
_LEARNING_RATE = 0.2
_SOFTMAX_ROWS = 1024


@dataclass(frozen=True)
class ModelShape:
    """Vocabulary size (`tokens`), embedding size (`dimensions`) and `context` length."""

    tokens: int
    dimensions: int
    context: int

    @property
    def class_size(self) -> int:
        return math.isqrt(self.tokens - 1) + 1

    @property
    def classes(self) -> int:
        return math.ceil(self.tokens / self.class_size)

    @property
    def tables(self) -> list[tuple[int, int]]:
        return [
            (self.tokens + 1, self.dimensions),
            (self.context * self.dimensions, self.dimensions),
            (self.tokens, self.dimensions + 1),
            (self.classes, self.dimensions + 1),
        ]

    @property
    def size(self) -> int:
        return sum(rows * columns for rows, columns in self.tables)


class LogBilinear:
    """The model's weight matrices, stored as views of one flat `parameters` array.

    The last row of `inputs` is the padding embedding for positions before the start of a text. The
    last column of `outputs` and `class_outputs` is the bias.
    """

    def __init__(self, shape: ModelShape, parameters: np.ndarray):
        # An unpickled array has its own copy of the dtype, which makes `add.at` many times slower.
        self.shape = shape
        self.parameters = parameters.view(np.float32)
        end_offsets = np.cumsum([rows * columns for rows, columns in shape.tables])
        matrices = map(
            np.reshape, np.split(self.parameters, end_offsets[:-1]), shape.tables
        )
        self.inputs, self.mixing, self.outputs, self.class_outputs = matrices

    @classmethod
    def from_unigrams(
        cls, shape: ModelShape, unigram_probs: np.ndarray, seed: int
    ) -> LogBilinear:
        """Initialize a model with small random embeddings that approximates `unigram_probs`."""
        rng = np.random.default_rng(seed)
        model = cls(shape, rng.normal(0, 0.05, shape.size).astype(np.float32))
        model.mixing[:] = (
            np.tile(np.eye(shape.dimensions), (shape.context, 1)) / shape.context
        )
        model.outputs[:, -1] = np.log(unigram_probs)
        model.class_outputs[:, -1] = np.log(_class_totals(shape, unigram_probs))
        return model

    def contexts(self, texts: RaggedArray) -> np.ndarray:
        """Return each token's preceding tokens within its text, nearest first."""
        positions = RaggedArray.ranges(0, texts.sizes).values
        lagged_tokens = [
            np.where(positions >= lag, np.roll(texts.values, lag), self.shape.tokens)
            for lag in range(1, self.shape.context + 1)
        ]
        return np.column_stack(lagged_tokens)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a trailing 1 for the bias."""
        context_vectors = self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.shape.dimensions + 1), np.float32)
        np.matmul(context_vectors, self.mixing, out=predicted[:, :-1])
        return context_vectors, predicted

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, normalized over the whole vocabulary."""
        class_size = self.shape.class_size
        class_ids, offsets = np.divmod(tokens, class_size)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(class_ids[order], np.arange(self.shape.classes + 1))
        log_probs = np.empty(len(tokens))
        for class_id, (class_start, class_end) in enumerate(pairwise(bounds.tolist())):
            token_vectors = self.outputs[
                class_id * class_size : (class_id + 1) * class_size
            ]
            for start in range(class_start, class_end, _SOFTMAX_ROWS):
                rows = order[start : min(start + _SOFTMAX_ROWS, class_end)]
                predicted = self.predict(contexts[rows])[1].T
                class_log_probs = _log_softmax(self.class_outputs @ predicted, class_id)
                log_probs[rows] = class_log_probs + _log_softmax(
                    token_vectors @ predicted, offsets[rows]
                )
        return log_probs


def _class_totals(shape: ModelShape, unigram_probs: np.ndarray) -> np.ndarray:
    return np.bincount(np.arange(shape.tokens) // shape.class_size, unigram_probs)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return each column's log-softmax at its target row. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


class _NoiseDistribution:
    """A distribution for drawing negative samples of tokens or classes."""

    def __init__(self, probs: np.ndarray):
        self.log_expected = np.log(_NOISE_SAMPLES * probs).astype(np.float32)
        self._edges = np.cumsum(probs)[:-1]

    def draw(self, rng: np.random.Generator, num_groups: int) -> np.ndarray:
        return np.searchsorted(self._edges, rng.random((num_groups, _NOISE_SAMPLES)))


class Trainer:
    """Trains a model in place with AdaGrad to distinguish observed tokens from unigram noise."""

    def __init__(
        self, model: LogBilinear, unigram_probs: np.ndarray, rng: np.random.Generator
    ):
        self._model, self._random = model, rng
        self._token_noise = _NoiseDistribution(unigram_probs)
        self._class_noise = _NoiseDistribution(
            _class_totals(model.shape, unigram_probs)
        )
        self._slope = LogBilinear(model.shape, np.zeros_like(model.parameters))
        self._squares = LogBilinear(model.shape, np.ones_like(model.parameters))
        # Every token in a batch updates the mixing matrix, so start it with a smaller step size.
        self._squares.mixing[:] = _BATCH_TOKENS

    def learn(self, texts: RaggedArray) -> None:
        """Train for one epoch in shuffled order, repeating a few tokens to pad the last group."""
        contexts = self._model.contexts(texts)
        num_groups = math.ceil(len(contexts) / _NOISE_GROUP_SIZE)
        order = np.resize(
            self._random.permutation(len(contexts)), num_groups * _NOISE_GROUP_SIZE
        )
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            self._step(contexts.take(batch, axis=0), texts.values[batch])

    def _step(self, contexts: np.ndarray, tokens: np.ndarray) -> None:
        model, grads = self._model, self._slope
        context_vectors, predicted = model.predict(contexts)
        class_ids = tokens // model.shape.class_size
        predicted_grad = self._contrast(
            predicted, tokens, model.outputs, grads.outputs, self._token_noise
        )
        predicted_grad += self._contrast(
            predicted,
            class_ids,
            model.class_outputs,
            grads.class_outputs,
            self._class_noise,
        )
        grads.mixing[:] = context_vectors.T @ predicted_grad[:, :-1]
        _scatter_add(grads.inputs, contexts, predicted_grad[:, :-1] @ model.mixing.T)

        gradient = grads.parameters
        squared_grad_sum = self._squares.parameters
        squared_grad_sum += gradient * gradient
        gradient *= _LEARNING_RATE
        gradient /= np.sqrt(squared_grad_sum)
        model.parameters += gradient
        gradient.fill(0)

    def _contrast(
        self,
        predicted: np.ndarray,
        target_ids: np.ndarray,
        weights: np.ndarray,
        weights_grad: np.ndarray,
        noise: _NoiseDistribution,
    ) -> np.ndarray:
        """Accumulate the NCE gradient into `weights_grad` and return the gradient for `predicted`."""
        grouped = predicted.reshape(-1, _NOISE_GROUP_SIZE, predicted.shape[1])
        noise_ids = noise.draw(self._random, len(grouped))
        target_vectors = weights.take(target_ids, axis=0)
        noise_vectors = weights.take(noise_ids, axis=0)
        target_vectors[:, -1] -= noise.log_expected[target_ids]
        noise_vectors[:, :, -1] -= noise.log_expected[noise_ids]
        target_error = sigmoid(-np.einsum("ij,ij->i", predicted, target_vectors))[
            :, None
        ]
        noise_error = sigmoid(grouped @ noise_vectors.transpose(0, 2, 1))
        _scatter_add(weights_grad, target_ids, target_error * predicted)
        _scatter_add(
            weights_grad, noise_ids, -(noise_error.transpose(0, 2, 1) @ grouped)
        )
        return target_error * target_vectors - (noise_error @ noise_vectors).reshape(
            predicted.shape
        )


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply `matrix[rows] += updates`, summing repeated rows. `np.add.at` is only fast in 1-D."""
    flat_indices = rows.reshape(-1, 1) * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.reshape(-1), updates.reshape(-1))
