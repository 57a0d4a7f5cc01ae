"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorised over batches of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from sparkwrangle.llm.batches import ranges

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score an item's features for label 1, and ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A CSR-style binary matrix. ``columns`` concatenates each row's nonzero indices. Rows must not be empty."""

    columns: np.ndarray
    row_sizes: np.ndarray
    n_columns: int
    # Make NumPy defer ``array @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.columns], np.cumsum(self.row_sizes) - self.row_sizes
        )

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(values, self.row_sizes), self.n_columns
        )


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix products of each sequence's 2x2 matrices, normalised to sum to one.

    Uses a pairwise parallel scan, so the number of steps is logarithmic in the sequence length.
    """
    odd = np.flatnonzero(positions % 2)
    even = np.flatnonzero((positions % 2 == 0) & (positions > 0))
    if not len(odd):
        return matrices

    def extend_prefixes(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        product = np.einsum(
            "abi,bci->aci",
            prefixes.take(indices - 1, axis=2),
            matrices.take(indices, axis=2),
        )
        return product / product.sum(axis=(0, 1))

    products = matrices.copy()
    products[:, :, odd] = _prefix_products(
        extend_prefixes(matrices, odd), positions[odd] // 2
    )
    products[:, :, even] = extend_prefixes(products, even)
    return products


class SequenceBatch:
    """A batch of concatenated sequences with one row of ``features`` per item. Sequences may be empty."""

    def __init__(self, features: np.ndarray | SparseBinaryMatrix, lengths: np.ndarray):
        self.features = features
        self._places = ranges(np.zeros_like(lengths), lengths)
        self._remaining = np.repeat(lengths, lengths) - 1 - self._places
        starts, lengths = (np.cumsum(lengths) - lengths)[lengths > 0], lengths[
            lengths > 0
        ]
        longest_first = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest_first], lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
        # Item indices per time step: the second item of every sequence, then the third, and so on.
        self._steps = [
            starts[:count] + step for step, count in enumerate(active_counts, 1)
        ]

    def _emissions(self, model: ChainCrf) -> np.ndarray:
        return np.column_stack(
            [np.zeros(len(self._places)), self.features @ model.weights]
        )

    def viterbi(self, model: ChainCrf) -> np.ndarray:
        """Decode the most likely label path for each sequence, breaking ties in favour of label 0."""
        best_scores = self._emissions(model)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in self._steps:
            path_scores = best_scores[indices - 1, :, None] + model.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(self._steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def log_likelihood(
        self, model: ChainCrf, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log-likelihood of ``labels`` and its gradient with the forward-backward algorithm.

        The gradient covers the weights, then the transitions, and equals observed minus expected counts.
        """
        emissions = self._emissions(model).T
        has_previous = self._places > 0
        scores = model.transitions[:, :, None] * has_previous + emissions
        max_scores = scores.max(axis=(0, 1))
        potentials = np.exp(scores - max_scores)
        alpha = _prefix_products(potentials, self._places)[0]
        beta = _prefix_products(
            potentials.transpose(1, 0, 2)[:, :, ::-1], self._remaining[::-1]
        )[:, :, ::-1].sum(axis=0)
        forward_scores = (
            np.roll(alpha / alpha.sum(axis=0), 1, axis=1)[:, None] * potentials
        )
        pair_marginals = forward_scores * np.where(
            self._remaining > 0, np.roll(beta, -1, axis=1), 1
        )
        pair_marginals /= pair_marginals.sum(axis=(0, 1))

        observed = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )
        log_partition = (np.log(forward_scores.sum(axis=(0, 1))) + max_scores).sum()
        log_prob = (
            (emissions[1] * labels).sum()
            + observed @ model.transitions.ravel()
            - log_partition
        )
        expected = (pair_marginals * has_previous).sum(axis=2).ravel()
        return log_prob, np.append(
            (labels - pair_marginals[:, 1].sum(axis=0)) @ self.features,
            observed - expected,
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, starting from zero.

    Stops when the relative improvement over the last ten iterates is within ``tolerance`` or the gradient is near zero.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    recent_losses = deque([np.inf, loss], maxlen=_LBFGS_HISTORY_SIZE)
    while recent_losses[0] - loss > tolerance * loss and np.abs(gradient).max() > 1e-6:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / np.linalg.norm(gradient)
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
        recent_losses.append(loss)
    return params


def fit_crf(
    sequences: SequenceBatch,
    labels: np.ndarray,
    *,
    penalty: float,
    tolerance: float = 0.02,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood minus the L2 term ``penalty * sum(parameters**2) / 2``."""
    # Scaling down frequent features preconditions the problem, which greatly reduces the number of iterations.
    feature_counts = np.append(
        np.ones(len(labels)) @ sequences.features, np.full(4, len(labels))
    )
    scales = (1 + feature_counts / 200) ** -0.5

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf((scales * params)[:-4], (scales * params)[-4:].reshape(2, 2))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_prob, gradient = sequences.log_likelihood(build_model(params), labels)
        return penalty * ((scales * params) ** 2).sum() / 2 - log_prob, scales * (
            penalty * scales * params - gradient
        )

    return build_model(
        _minimise_lbfgs(compute_loss_and_gradient, len(scales), tolerance)
    )
