"""Sparse logistic regression on bag-of-words features for a bounded number of examples."""

from dataclasses import dataclass

import numpy as np

# A term is selected only if its odds ratio for the positive class exceeds this value
_MIN_ODDS_RATIO = 3.0
# and the z-score of that association exceeds this one.
_MIN_ASSOCIATION_SCORE = 3.0
_STEPS = 300


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Bags:
    """Sparse bag-of-words matrix with ``count`` rows, in coordinate (COO) format.

    The entry at row ``rows[i]`` and column ``terms[i]`` is ``values[i]``.
    """

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def among(self, terms: np.ndarray) -> "Bags":
        """Keep only the given sorted ``terms``, reindexed by their position in that array."""
        mask = np.isin(self.terms, terms, kind="table")
        term_indices = np.searchsorted(terms, self.terms[mask])
        return Bags(self.count, self.rows[mask], term_indices, self.values[mask])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-term weights."""
        return np.bincount(self.rows, weights[self.terms] * self.values, self.count)


@dataclass(frozen=True)
class LinearModel:
    """Logistic model with a weight per term, a weight per dense feature, and an intercept."""

    terms: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def probabilities(self, bags: Bags, inputs: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``bags`` and ``inputs``."""
        term_logits = bags.among(self.terms).times(self.term_weights)
        return _sigmoid(term_logits + inputs @ self.input_weights + self.intercept)


def _select_predictive_terms(
    bags: Bags, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the terms that are significantly overrepresented in positive training examples."""
    counts = np.bincount(bags.terms[train_mask[bags.rows]])
    terms, positive_counts = np.unique(
        bags.terms[(train_mask & labels)[bags.rows]], return_counts=True
    )
    prior = positive_counts.sum() / max(1, counts.sum())
    counts = counts[terms]
    has_high_odds = positive_counts * (1 - prior) > _MIN_ODDS_RATIO * prior * (
        counts - positive_counts
    )
    is_significant = (
        positive_counts - prior * counts - 0.5
        > _MIN_ASSOCIATION_SCORE * np.sqrt(counts * prior * (1 - prior))
    )
    return terms[has_high_odds & is_significant]


def fit_logistic(
    bags: Bags,
    inputs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    l1_penalty: float,
) -> LinearModel:
    """Fit an L1-regularized logistic regression on the examples selected by ``train_mask``.

    Uses accelerated proximal gradient descent. Each weight has its own step size, derived from a
    diagonal bound on the Hessian, so ``bags.values`` and ``inputs`` must be non-negative. If there
    are no positive training examples, the model always predicts 0.
    """
    if not (labels & train_mask).any():
        return LinearModel(
            np.zeros(0, np.int64), np.zeros(0), np.zeros(inputs.shape[1]), -np.inf
        )
    terms = _select_predictive_terms(bags, labels, train_mask)
    sparse = bags.among(terms)
    dense = np.column_stack([inputs, np.ones(bags.count)])

    def forward(weights: np.ndarray) -> np.ndarray:
        return sparse.times(weights) + dense @ weights[len(terms) :]

    def backward(errors: np.ndarray) -> np.ndarray:
        errors = errors * train_mask
        term_gradient = np.bincount(
            sparse.terms, errors[sparse.rows] * sparse.values, len(terms)
        )
        return np.concatenate([term_gradient, errors @ dense])

    num_weights = len(terms) + dense.shape[1]
    step_sizes = 4 / np.maximum(backward(forward(np.ones(num_weights))), 1)
    shrinkage = step_sizes * np.append(np.full(num_weights - 1, l1_penalty), 0)
    weights = lookahead = np.zeros(num_weights)
    for step in range(_STEPS):
        updated = lookahead - step_sizes * backward(
            _sigmoid(forward(lookahead)) - labels
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return LinearModel(
        terms, weights[: len(terms)], weights[len(terms) : -1], weights[-1]
    )
