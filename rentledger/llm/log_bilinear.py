"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context vector is the sum of the embeddings of the two preceding tokens. A token's score is the dot product of
the context vector and its target embedding, plus a bias, plus its unigram log probability.
"""

from dataclasses import dataclass, field
from typing import Self

import numpy as np

_TRAINING_BATCH_SIZE = 2048
_NOISE_SAMPLES = 16
_NOISE_GROUPS = 32
_LEARNING_RATE = 0.1
_DAMPING = 1.0
_INIT_SCALE = 0.05
_SCORING_BATCH_SIZE = 8192
_NORMALIZATION_BATCH_SIZE = 2048


@dataclass
class LogBilinear:
    """Log-bilinear trigram language model, with the unigram distribution as ``noise``.

    ``weights`` stacks three embedding tables, one per trigram position: two for the context and one for the target.
    The last row of each is the start-of-text token. Component 0 of the context vector is fixed at 1, so component 0
    of the target embedding acts as the bias.

    Additional child tokens appear only as targets. A child's embedding is that of its entry in ``parents`` plus its
    row of ``offsets``, so a rare token starts from its parent's learned embedding.
    """

    noise: np.ndarray
    weights: np.ndarray
    parents: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.float32))

    def __post_init__(self):
        self._first_child = len(self.noise) - len(self.parents)
        self._rows = np.append(np.arange(self._first_child), self.parents)

    @classmethod
    def untrained(
        cls, noise: np.ndarray, parents: np.ndarray, dimensions: int, seed: int
    ) -> Self:
        """Create a randomly initialised model whose predictions are close to the unigram distribution."""
        weights = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (3, len(noise) - len(parents) + 1, dimensions)
        )
        weights[:, :, 0] = 0
        return cls(
            noise,
            weights.astype(np.float32),
            parents,
            np.zeros((len(parents), dimensions), np.float32),
        )

    def train(
        self,
        trigrams: np.ndarray,
        accumulators: tuple[np.ndarray, np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch over ``trigrams``, learning to distinguish each target token from noise samples.

        ``accumulators`` holds the summed squared gradients across calls, in the shapes of the weights and offsets.
        """
        trigrams = trigrams[rng.permutation(len(trigrams))]
        noise_cdf, (weight_acc, offset_acc) = np.cumsum(self.noise)[:-1], accumulators
        for start in range(0, len(trigrams), _TRAINING_BATCH_SIZE):
            samples = np.searchsorted(
                noise_cdf, rng.random((_NOISE_GROUPS, _NOISE_SAMPLES))
            )
            weight_grad, children, offset_grad = self.gradients(
                trigrams[start : start + _TRAINING_BATCH_SIZE], samples
            )
            weight_acc += weight_grad * weight_grad
            self.weights += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_acc + _DAMPING)
            )
            offset_acc[children] = child_acc = (
                offset_acc[children] + offset_grad * offset_grad
            )
            self.offsets[children] += (
                _LEARNING_RATE * offset_grad / np.sqrt(child_acc + _DAMPING)
            )

    def gradient(self, trigrams: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Return the NCE gradient for the weights. Each row of ``samples`` is shared by a group of trigrams."""
        return self.gradients(trigrams, samples)[0]

    def gradients(
        self, trigrams: np.ndarray, samples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weight gradient, the indices of the affected ``offsets`` rows, and the gradient for those rows."""
        num_groups, k = samples.shape
        dimensions = self.weights.shape[2]
        grouped_context = np.zeros(
            (num_groups, -(-len(trigrams) // num_groups), dimensions),
            self.weights.dtype,
        )
        context = grouped_context.reshape(-1, dimensions)[: len(trigrams)]
        context[:] = self._predictions(trigrams)
        pos = self._targets(trigrams[:, 2])
        neg = self._targets(samples.ravel()).reshape(num_groups, k, dimensions)

        # The model-to-noise odds are exp(dot product) / k, because the unigram probability cancels out.
        pos_error = (
            1
            - _sigmoid(np.einsum("ij,ij->i", context, pos) - float(np.log(k)))[:, None]
        )
        neg_error = _sigmoid(
            grouped_context @ neg.transpose(0, 2, 1) - float(np.log(k))
        )
        context_grad = (
            pos_error * pos - (neg_error @ neg).reshape(-1, dimensions)[: len(trigrams)]
        )
        context_grad[:, 0] = 0
        neg_grad = -(neg_error.transpose(0, 2, 1) @ grouped_context)

        targets = np.append(trigrams[:, 2], samples)
        target_grad = np.concatenate(
            (pos_error * context, neg_grad.reshape(-1, dimensions))
        )
        layers = (
            (trigrams[:, 0], context_grad),
            (trigrams[:, 1], context_grad),
            (self._rows[targets], target_grad),
        )
        weight_grad = np.stack(
            [_row_sums(rows, values, self.weights.shape[1]) for rows, values in layers]
        )
        is_child = targets >= self._first_child
        children, child_indices = np.unique(
            targets[is_child] - self._first_child, return_inverse=True
        )
        return (
            weight_grad,
            children,
            _row_sums(child_indices, target_grad[is_child], len(children)),
        )

    def log_normalisers(self) -> np.ndarray:
        """Return the log of the softmax denominator for every possible context.

        Scores are additive, so their exponentials factorise and all denominators reduce to one matrix product.
        """
        totals = np.zeros((self.weights.shape[1],) * 2, self.weights.dtype)
        for token_ids in np.array_split(
            np.arange(len(self.noise)), -(-len(self.noise) // _NORMALIZATION_BATCH_SIZE)
        ):
            targets = self._targets(token_ids)
            first_factor, second_factor = (
                np.exp(self.weights[layer] @ targets.T) for layer in (0, 1)
            )
            first_factor *= (self.noise[token_ids] * np.exp(targets[:, 0])).astype(
                first_factor.dtype
            )
            totals += first_factor @ second_factor.T
        return np.log(totals)

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the exactly normalised natural log probability of each trigram's last token."""
        scores = (
            np.log(self.noise)[trigrams[:, 2]]
            - log_normalisers[trigrams[:, 0], trigrams[:, 1]]
        )
        for start in range(0, len(trigrams), _SCORING_BATCH_SIZE):
            batch = trigrams[start : start + _SCORING_BATCH_SIZE]
            targets = self._targets(batch[:, 2])
            scores[start : start + len(batch)] += np.einsum(
                "ij,ij->i", self._predictions(batch), targets
            )
        return scores

    def _targets(self, token_ids: np.ndarray) -> np.ndarray:
        embeddings = self.weights[2].take(self._rows[token_ids], axis=0)
        children = np.flatnonzero(token_ids >= self._first_child)
        embeddings[children] += self.offsets.take(
            token_ids[children] - self._first_child, axis=0
        )
        return embeddings

    def _predictions(self, trigrams: np.ndarray) -> np.ndarray:
        context = self.weights[0].take(trigrams[:, 0], axis=0) + self.weights[1].take(
            trigrams[:, 1], axis=0
        )
        context[:, 0] = 1
        return context


def _row_sums(row_indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    width = values.shape[1]
    flat_indices = row_indices[:, None] * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), values.ravel(), size * width)
        .reshape(size, width)
        .astype(values.dtype)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
