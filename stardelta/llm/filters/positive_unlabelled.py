"""Positive-unlabelled (PU) learning, where the unlabelled data is an unknown mixture of positives and negatives."""

import numpy as np

from stardelta.llm.filters.training import logistic

# Adam's initial learning rate and the decay rates of its first and second moment estimates.
STEP_SIZE = 0.2
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
# Failure probability (delta) of the confidence bound used to estimate the class prior.
PRIOR_RISK = 0.1


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, l2: float, n_steps: int
) -> np.ndarray:
    """Minimise the non-negative PU risk (Kiryo et al., 2017) with logistic loss. Return the weights, bias last.

    The unbiased estimate of the negative-class risk is the loss from treating all unlabelled examples
    as negative, minus ``prior`` times the same loss on the positives. An estimate below zero indicates
    overfitting to the positives, so that step performs gradient ascent on the estimate instead.
    """
    centre = unlabelled.mean(axis=0)
    positive_mean = np.append(positives.mean(axis=0) - centre, 1)
    penalties = np.append(np.full(len(centre), l2), 0)
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    for step in range(1, n_steps + 1):
        unlabelled_loss, unlabelled_gradient = _negative_class_loss(
            unlabelled, centre, weights
        )
        positive_loss, positive_gradient = _negative_class_loss(
            positives, centre, weights
        )
        negative_gradient = unlabelled_gradient - prior * positive_gradient
        if unlabelled_loss >= prior * positive_loss:
            gradient = (
                prior * (positive_gradient - positive_mean)
                + negative_gradient
                + penalties * weights
            )
        else:
            gradient = penalties * weights - negative_gradient
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-6)
        )
        weights -= STEP_SIZE * (1 - step / n_steps) * direction
    return np.append(weights[:-1], weights[-1] - centre @ weights[:-1])


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from score histograms (Garg et al., 2021).

    For any threshold, the ratio of the unlabelled to the positive fraction scoring above it is an upper
    bound on the prior, and is tight if no negatives score that high. The threshold with the lowest upper
    confidence bound is used. The positives must be held out from training the scoring model.
    """
    sizes = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    positive_tail, unlabelled_tail = (
        np.cumsum([positive_counts[::-1], unlabelled_counts[::-1]], axis=1)
        / sizes[:, None]
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = np.sqrt(np.log(4 / PRIOR_RISK) / (2 * sizes)).sum()
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def _negative_class_loss(
    features: np.ndarray, centre: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every example as negative.

    Centring speeds up convergence. It is applied implicitly to avoid copying the large feature matrix.
    """
    logits = features @ weights[:-1].astype(features.dtype) + float(
        weights[-1] - centre @ weights[:-1]
    )
    losses = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    logit_grads = logistic(logits)
    return losses.mean(), np.append(
        logit_grads @ features / len(features) - logit_grads.mean() * centre,
        logit_grads.mean(),
    )
