"""Fit a sparse noisy-OR logistic model to labelled bags (multiple-instance learning)."""

from typing import NamedTuple

import numpy as np

from spokelake.llm import arrays

_INITIAL_BIAS = -10.0
# Minimum log-likelihood gain for a feature to get a non-zero initial weight.
_MIN_EVIDENCE = 5.0
_L1_PENALTY = 0.03
_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.2


class Bags(NamedTuple):
    """Labelled bags with instance counts in ``sizes``. Only instances with features are stored."""

    positive: np.ndarray
    sizes: np.ndarray
    instance_bags: np.ndarray
    entry_instances: np.ndarray
    entry_features: np.ndarray


def softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute ``log(1 + exp(logits))``, the negative log-probability of the event not occurring."""
    return np.logaddexp(0, logits)


def fit_noisy_or(bags: Bags, n_features: int) -> tuple[np.ndarray, float, float]:
    """Fit and return non-negative feature weights, the instance bias and the bag leak, as logits.

    The L1-penalised likelihood is maximised by projected Adam with a learning rate that decays to
    zero. The objective is not concave, so weights are initialised from a greedy cover of the
    positive bags. For this, features should be indexed from most to least promising.
    """
    params = np.concatenate(
        [_init_weights_greedily(bags, n_features), [_INITIAL_BIAS, -4.0]]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _gradient(bags, params[:-2], *params[-2:])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], float(params[-2]), float(params[-1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-softplus(-logits))


def _init_weights_greedily(bags: Bags, n_features: int) -> np.ndarray:
    """Initialise weights for features that explain positive bags not covered by earlier features."""
    bag_ids = bags.instance_bags[bags.entry_instances]
    features, bag_ids = arrays.distinct_pairs(bags.entry_features, bag_ids)
    offsets = np.searchsorted(features, np.arange(n_features + 1))
    base_rate = (bags.positive.sum() + 1) / (len(bags.positive) + 2)
    weights = np.zeros(n_features)
    unexplained = bags.positive.copy()
    for feature in range(n_features):
        feature_bags = bag_ids[offsets[feature] : offsets[feature + 1]]
        n_positive = unexplained[feature_bags].sum()
        n_negative = (~bags.positive[feature_bags]).sum()
        precision = (n_positive + base_rate) / (n_positive + n_negative + 1)
        evidence = n_positive * np.log(precision / base_rate) + n_negative * np.log(
            (1 - precision) / (1 - base_rate)
        )
        if precision > base_rate and evidence >= _MIN_EVIDENCE:
            weights[feature] = max(
                np.log(precision / (1 - precision)) - _INITIAL_BIAS, 0
            )
            unexplained[feature_bags] = False
    return weights


def _gradient(bags: Bags, weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
    """Compute the gradient of the penalised negative log-likelihood w.r.t. weights, bias and leak."""
    n_bags = len(bags.sizes)
    n_instances = len(bags.instance_bags)
    n_featureless = bags.sizes - np.bincount(bags.instance_bags, minlength=n_bags)
    logits = bias + np.bincount(
        bags.entry_instances, weights[bags.entry_features], n_instances
    )
    hazards = softplus(leak) + n_featureless * softplus(bias)
    hazards += np.bincount(bags.instance_bags, softplus(logits), n_bags)
    grad_hazards = np.where(bags.positive, np.exp(-hazards) / np.expm1(-hazards), 1.0)
    grad_logits = grad_hazards[bags.instance_bags] * _sigmoid(logits)
    grad_weights = np.bincount(
        bags.entry_features, grad_logits[bags.entry_instances], len(weights)
    )
    # Weak priors regularise the intercepts when few bags constrain them.
    grad_bias = (
        grad_logits.sum()
        + grad_hazards @ n_featureless * _sigmoid(bias)
        + (bias - _INITIAL_BIAS)
    )
    grad_leak = (grad_hazards.sum() + 10) * _sigmoid(leak) - 0.1
    return np.concatenate([grad_weights + _L1_PENALTY, [grad_bias, grad_leak]])
