"""A decision tree classifier for small labelled datasets, with vectorized prediction."""

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A decision tree node, where `share` is the fraction of training samples with label 1.

    An internal node routes rows whose `feature` is at most `threshold` to `low`, and the rest to `high`.
    """

    share: float
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        probabilities = np.full(len(features), self.share)
        if self.low:
            is_low = features[:, self.feature] <= self.threshold
            probabilities[is_low], probabilities[~is_low] = self.low.predict(
                features[is_low]
            ), self.high.predict(features[~is_low])
        return probabilities


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree greedily, splitting while Gini impurity decreases and `max_depth` and `min_leaf` allow."""
    count, positives = len(labels), labels.sum()
    if not max_depth or count < 2 * min_leaf or positives in (0, count):
        return Tree(positives / count)
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    low_count = np.arange(1, count)[:, None]
    low_positives = np.cumsum(labels[order], axis=0)[:-1]
    impurity = _gini_impurity(low_positives, low_count) + _gini_impurity(
        positives - low_positives, count - low_count
    )
    impurity[
        (sorted_values[1:] == sorted_values[:-1])
        | (np.minimum(low_count, count - low_count) < min_leaf)
    ] = np.inf
    split_idx, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[split_idx, feature] >= _gini_impurity(positives, count):
        return Tree(positives / count)
    low, high = (
        fit_tree(features[indices], labels[indices], max_depth - 1, min_leaf)
        for indices in np.split(order[:, feature], [split_idx + 1])
    )
    return Tree(
        positives / count,
        int(feature),
        sorted_values[split_idx : split_idx + 2, feature].mean(),
        low,
        high,
    )


def _gini_impurity(positives, count):
    return positives * (count - positives) / count
