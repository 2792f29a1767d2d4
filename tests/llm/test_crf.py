from itertools import pairwise, product

import numpy as np
import pytest

from tillhouse.llm.crf import NUM_FEATURES, Chain, Crf

LABELS, KINDS = 3, 5


def random_model_and_chain(seed, lengths):
    rng = np.random.default_rng(seed)
    weights = np.zeros((LABELS, NUM_FEATURES), np.float32)
    weights[:, :7] = rng.normal(size=(LABELS, 7))
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    token_types = rng.permutation(len(is_start)) % KINDS
    chain = Chain(
        token_types,
        is_start,
        rng.integers(7, size=2 * KINDS),
        np.tile(np.arange(KINDS), 2),
    )
    return Crf(weights, rng.normal(size=(LABELS, LABELS)).astype(np.float32)), chain


def enumerate_labellings(model, chain):
    """Yield the token slice, all possible label paths and their probabilities for each sequence."""
    for start, stop in pairwise([*np.flatnonzero(chain.opens), len(chain.opens)]):
        emissions = [
            model.weights[:, chain.features[chain.holders == type_id]].sum(1)
            for type_id in chain.kinds[start:stop]
        ]
        paths = np.array(list(product(range(LABELS), repeat=stop - start)))
        emission_totals = np.array(emissions)[np.arange(stop - start), paths].sum(
            axis=1
        )
        path_weights = np.exp(
            emission_totals + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        yield slice(start, stop), paths, path_weights / path_weights.sum()


@pytest.mark.parametrize("lengths", [[5], [1, 1, 4], [6, 3, 1, 5, 2] * 9])
def test_marginals_match_brute_force_enumeration(lengths):
    model, chain = random_model_and_chain(len(lengths), lengths)
    marginals = model.marginals(chain)
    for token_slice, paths, probs in enumerate_labellings(model, chain):
        expected = [probs @ (paths == label) for label in range(LABELS)]
        np.testing.assert_allclose(marginals[:, token_slice], expected, atol=1e-5)


def test_log_likelihood_gradient_matches_finite_differences():
    model, chain = random_model_and_chain(0, [4, 1, 5, 3])
    labels = np.arange(13) ** 2 % LABELS

    def log_likelihood():
        labellings = enumerate_labellings(model, chain)
        return sum(
            np.log(probs[(paths == labels[token_slice]).all(axis=1)][0])
            for token_slice, paths, probs in labellings
        )

    for params, gradient in zip(
        (model.weights, model.transitions), model.gradient(chain, labels)
    ):
        for index in product(range(LABELS), range(3)):
            params[index] += 0.01
            ll_plus = log_likelihood()
            params[index] -= 0.02
            ll_minus = log_likelihood()
            params[index] += 0.01
            assert gradient[index] == pytest.approx(
                (ll_plus - ll_minus) / 0.02, abs=0.01
            )


def test_marginals_stay_finite_on_long_chain_with_extreme_weights():
    model, chain = random_model_and_chain(1, [300_000])
    model.weights[:] *= 500
    np.testing.assert_allclose(model.marginals(chain).sum(axis=0), 1, atol=1e-5)
