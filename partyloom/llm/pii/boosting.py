"""Gradient-boosted decision trees over small count features, evaluated as a single SQL expression."""

from dataclasses import dataclass

import numpy as np

from partyloom.llm.calibration import sigmoid

# Feature counts are clipped to this value.
_MAX_COUNT = 63
_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature`` <= ``cut`` to ``low`` and the rest to ``high``. Leaves are floats."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a row's log-odds."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_positive: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble, with each tree taking a Newton step on the logistic loss, scaled by ``learning_rate``."""
        rows, weights = np.unique(
            np.column_stack([features, is_positive]), axis=0, return_counts=True
        )
        counts = np.minimum(rows[:, :-1], _MAX_COUNT)
        labels = rows[:, -1]
        margins, trees = np.zeros(len(rows)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    counts,
                    weights * (labels - probs),
                    weights * probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], counts)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression that computes the margin for the feature array ``features_expr``."""

        def to_sql(tree: Split | float) -> str:
            if isinstance(tree, Split):
                return f"if({features_expr}[{tree.feature}] <= {tree.cut}, {to_sql(tree.low)}, {to_sql(tree.high)})"
            return f"{tree!r}D"

        return f"aggregate(array({', '.join(map(to_sql, self.trees))}), 0D, (total, leaf) -> total + leaf)"


def _grow_tree(
    counts: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _REGULARIZATION)

    if depth:
        low_residual, low_hessian = (
            np.array(
                [np.bincount(column, weights, _MAX_COUNT + 1) for column in counts.T]
            ).cumsum(axis=1)
            for weights in (residual, hessian)
        )
        scores = score_leaf(low_residual, low_hessian) + score_leaf(
            residual.sum() - low_residual, hessian.sum() - low_hessian
        )
        feature, threshold = map(int, np.unravel_index(scores.argmax(), scores.shape))
        if scores[feature, threshold] > score_leaf(residual.sum(), hessian.sum()) + 0.1:
            is_low = counts[:, feature] <= threshold
            children = (
                _grow_tree(
                    counts[mask],
                    residual[mask],
                    hessian[mask],
                    depth - 1,
                    learning_rate,
                )
                for mask in (is_low, ~is_low)
            )
            return Split(feature, threshold, *children)
    return float(learning_rate * residual.sum() / (hessian.sum() + _REGULARIZATION))


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, Split):
        is_low = features[:, tree.feature] <= tree.cut
        return np.where(
            is_low,
            _predict_tree(tree.low, features),
            _predict_tree(tree.high, features),
        )
    return np.full(len(features), tree)
