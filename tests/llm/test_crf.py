"""Test the conditional random field against brute-force enumeration of all label sequences."""

from itertools import product

import numpy as np
import pytest

from pagefold.llm.batches import RaggedArray
from pagefold.llm.crf import LinearChainCRF, Features

RNG = np.random.default_rng(0)
FEATURES = Features(5, [(RNG.integers(0, 6, (2, 7)), np.array([0, 0, 1, 2, 3, 4, 4]))])
CHAINS = RaggedArray.of_lengths(RNG.integers(0, 5, 12), np.array([3, 0, 5, 1, 3]))
LABELS = RNG.integers(0, 3, 12)
MODEL = LinearChainCRF(
    RNG.normal(size=(3, 6)), RNG.normal(size=(3, 3)).astype(np.float32)
)


def enumerate_label_sequences(model):
    scores = np.array([FEATURES.scores(weights) for weights in model.weights])
    for items in np.split(CHAINS.values, CHAINS.offsets[1:-1]):
        paths = np.array(list(product(range(3), repeat=len(items))), int)
        weights = np.exp(
            scores[paths, items].sum(1)
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        yield paths, weights / weights.sum()


def log_likelihood(model):
    labels = np.split(LABELS, CHAINS.offsets[1:-1])
    return sum(
        np.log(probs[(paths == true_labels).all(1)].sum())
        for (paths, probs), true_labels in zip(enumerate_label_sequences(model), labels)
    )


def test_marginals_match_brute_force_enumeration():
    expected = np.concatenate(
        [
            np.einsum("p,ptk->tk", probs, np.eye(3)[paths])
            for paths, probs in enumerate_label_sequences(MODEL)
        ]
    )
    assert MODEL.marginals(MODEL.emissions(FEATURES), CHAINS) == pytest.approx(
        expected, abs=1e-5
    )


def test_fit_converges_to_regularized_optimum():
    model = LinearChainCRF.fit(FEATURES, CHAINS, LABELS, (3, 6), penalty=1.0, steps=400)

    def objective(weights, transitions):
        return (
            log_likelihood(LinearChainCRF(weights, transitions))
            - ((weights**2).sum() + (transitions**2).sum()) / 2
        )

    optimum = objective(model.weights, model.transitions)
    for _ in range(30):
        perturbations = RNG.normal(0, 0.02, (3, 6)), RNG.normal(0, 0.02, (3, 3))
        assert objective(model.weights + perturbations[0], model.transitions) < optimum
        assert objective(model.weights, model.transitions + perturbations[1]) < optimum


def test_long_chains_do_not_underflow():
    chain = RaggedArray.of_lengths(RNG.integers(0, 5, 20_000), np.array([20_000]))
    assert MODEL.marginals(MODEL.emissions(FEATURES), chain).sum(1) == pytest.approx(
        1, abs=1e-5
    )
