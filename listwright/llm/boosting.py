"""Small gradient-boosted trees that compile to a single SQL expression.

As an expression, the model runs in Spark's generated code alongside the features and needs neither
a vector column nor a UDF call. It is trained on examples that Spark has already aggregated into
distinct feature values with counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few examples toward zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    """Tree node that routes feature values <= ``bound`` to ``low`` and the rest to ``high``."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
) -> list[Split | float]:
    """Fit trees by Newton boosting on the log loss.

    Features must be small non-negative integers. Each row represents ``counts`` examples.
    """
    ensemble, margins = [], np.zeros(len(features))
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals = positives - counts * probs
        hessians = counts * probs * (1 - probs)
        ensemble.append(_grow_tree(features, residuals, hessians, depth, rate))
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(
    ensemble: Sequence[Split | float], features: np.ndarray
) -> np.ndarray:
    """Return each row's raw margin, the sum of its leaf values across all trees."""

    def predict_node(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        is_low = features[:, node.feature] <= node.bound
        return np.where(is_low, predict_node(node.low), predict_node(node.high))

    return sum(map(predict_node, ensemble), np.zeros(len(features)))


def build_margin_sql(ensemble: Sequence[Split | float], columns: Sequence[str]) -> str:
    """Build the SQL equivalent of ``predict_margins`` over the given feature columns."""

    def to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"IF({columns[node.feature]} <= {node.bound}, {to_sql(node.low)}, {to_sql(node.high)})"

    return " + ".join(map(to_sql, ensemble))


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds on held-out rows (Platt, 1999)."""
    negatives = counts - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # This upper bound on the Hessian prevents overshooting, even if the classes are separable.
    inv_hessian = np.linalg.inv(
        design.T @ (design * counts[:, None]) / 4 + _L2_PENALTY * np.eye(2)
    )
    coefficients = np.array([1.0, 0.0])
    for _ in range(500):
        coefficients += (
            inv_hessian @ design.T @ (targets - counts * sigmoid(design @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    best_score = score_leaf(residuals.sum(), hessians.sum()) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else []):
        cum_resid, cum_hess = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = score_leaf(cum_resid, cum_hess) + score_leaf(
            cum_resid[-1] - cum_resid, cum_hess[-1] - cum_hess
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(rate * residuals.sum() / (hessians.sum() + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1, rate)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)
