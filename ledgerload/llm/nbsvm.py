"""A linear SVM on naive Bayes features (Wang and Manning, "Baselines and Bigrams", 2012).

Each example is an array of distinct feature indices. Its vector holds the log-count ratio of each
feature, divided by the square root of the example's length so that long texts don't dominate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_CALIBRATION_FOLDS = 4


def fit_nbsvm(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias for the log-odds of label 1: ``bias + sum(weights[x]) / sqrt(len(x))``.

    The SVM alone determines the decision boundary. Its margins are calibrated to log-odds using a
    second SVM's margins on held-out examples. With fewer than two classes, the weights are zero and
    the bias is the smoothed prior log-odds.
    """
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        return np.zeros(num_features), float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )

    held_out_mask = np.arange(len(labels)) % _CALIBRATION_FOLDS == 0
    train_examples = [
        example
        for example, is_held_out in zip(examples, held_out_mask, strict=True)
        if not is_held_out
    ]
    weights, bias = _fit_margins(
        train_examples, labels[~held_out_mask], num_features, cost
    )
    margins = [
        bias + weights[x].sum() * _length_norm_factor(x)
        for x in examples[::_CALIBRATION_FOLDS]
    ]
    slope = _platt_slope(np.array(margins), labels[held_out_mask])

    weights, bias = _fit_margins(examples, labels, num_features, cost)
    return slope * weights, slope * bias


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's log-likelihood ratio of label 1 to label 0.

    Pseudo-counts are proportional to class size, so an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, num_features), np.float32)
    for example, label in zip(examples, labels, strict=True):
        counts[label][example] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1).astype(np.float32)
    rates = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(rates[1] / rates[0])


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge loss)`` as in Hsieh et al. (2008).

    Uses shrinking: correctly classified examples well outside the margin are skipped until the
    active set has converged.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    active = np.ones(len(signs), bool)
    for _ in range(max_epochs):
        max_violation, is_full_pass = 0.0, active.all()
        for i in rng.permutation(np.flatnonzero(active)):
            gradient = signs[i] * (weights[examples[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[examples[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
            elif gradient > 2 * tolerance:
                active[i] = False
        if max_violation < tolerance:
            if is_full_pass:
                break
            active[:] = True
    return weights, float(bias)


def _length_norm_factor(example: np.ndarray) -> float:
    return max(len(example), 1) ** -0.5


def _fit_margins(
    examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    ratios = log_count_ratios(examples, labels, num_features)
    values = [ratios[example] * _length_norm_factor(example) for example in examples]
    weights, bias = dual_coordinate_descent(
        examples, values, 2.0 * labels - 1, num_features, cost
    )
    return weights * ratios, bias


def _platt_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the margin scale factor that minimises log loss against Platt's smoothed targets."""
    num_positives = labels.sum()
    num_negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    slopes = np.geomspace(0.25, 32, 57)
    log_odds = np.outer(slopes, margins)
    return float(
        slopes[(np.logaddexp(0, log_odds) - targets * log_odds).sum(axis=1).argmin()]
    )
