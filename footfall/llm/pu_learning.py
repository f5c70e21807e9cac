"""Train a sparse linear classifier with positive-unlabelled (PU) learning.

Unlabelled examples are positive with probability `prior`. The negative-class risk can therefore be
estimated as the risk of classifying all unlabelled examples as negative, minus the contribution of
the positives among them. A flexible model can drive that estimate below zero by overfitting the
positives; the non-negative estimator (Kiryo et al., 2017) reverses the gradient when that happens.
"""

import numpy as np

# Adam optimiser hyperparameters.
_LEARNING_RATE = 0.1
_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk with respect to each logit, using sigmoid loss.

    The loss is bounded, so a few memorised positives cannot offset the errors on all the others.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probs = sigmoid(logits)
    sigmoid_grad = probs * (1 - probs)
    if negative_weights @ probs < 0:
        return -negative_weights * sigmoid_grad
    return (negative_weights - positive_weights) * sigmoid_grad


def fit_weights(
    examples: np.ndarray,
    features: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    dropout: float,
    num_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise the non-negative risk plus the L1 `penalties`.

    Example `examples[i]` has the binary feature `features[i]`, and `is_positive` separates labelled
    positives from unlabelled examples. Weights are constrained to be non-negative, so an example
    cannot evade detection by adding features. Each step applies a new dropout mask, so a predictive
    feature gains weight even when other features already explain the examples that contain it.
    """
    params = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    weights = params[:-1]
    first_moment, second_moment = np.zeros((2, len(params)))
    rng = np.random.default_rng(0)
    for step in range(1, num_steps + 1):
        mask = rng.random(len(features)) >= dropout
        logits = (
            np.bincount(examples, weights[features] * mask, len(is_positive))
            + params[-1]
        )
        logit_grad = risk_gradient(logits, is_positive, prior)
        weight_grad = (
            np.bincount(features, logit_grad[examples] * mask, len(weights)) + penalties
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += (1 - _FIRST_MOMENT_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SECOND_MOMENT_DECAY**step)) + 1e-12
        params -= (
            _LEARNING_RATE
            * first_moment
            / (1 - _FIRST_MOMENT_DECAY**step)
            / denominator
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])
