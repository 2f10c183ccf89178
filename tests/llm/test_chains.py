from itertools import pairwise, product

import numpy as np
import pytest

from reelmart.llm import chains
from reelmart.llm.chains import MarkovChain

SHORT_CHAINS = [
    [0],
    [0, 0],
    [3, 0],
    [1, 2, 3, 4, 1, 2, 0],
    [1, 0, 0, 4, 4, 0, 2, 3, 1, 1, 0],
]


def _make_random_model(num_states, seed):
    rng = np.random.default_rng(seed)
    emissions = rng.uniform(0.01, 3, (num_states, 5))
    emissions[:, 0] = np.eye(num_states)[0]
    return rng.uniform(0.01, 2, (num_states, num_states)), emissions


@pytest.mark.parametrize("group_width", [3, 4096])
@pytest.mark.parametrize("observations", SHORT_CHAINS)
def test_forward_backward_matches_brute_force_sum_over_paths(
    monkeypatch, group_width, observations
):
    monkeypatch.setattr(chains, "GROUP_WIDTH", group_width)
    transitions, emissions = _make_random_model(3, len(observations))
    total = 0
    marginals = np.zeros((3, len(observations)))
    transition_counts = np.zeros((3, 3))
    for path in product(*(range(3 if observed else 1) for observed in observations)):
        steps = list(pairwise((0, *path)))
        weight = (
            np.prod([transitions[step] for step in steps])
            * emissions[path, observations].prod()
        )
        total += weight
        marginals[path, range(len(path))] += weight
        np.add.at(transition_counts, tuple(zip(*steps)), weight)
    chain = MarkovChain(
        np.array(observations), transitions, lambda observed: emissions[:, observed]
    )
    _, actual_marginals, actual_counts = zip(*chain.posteriors())
    assert chain.log_scales().sum() == pytest.approx(np.log(total))
    assert np.allclose(np.hstack(actual_marginals), marginals / total) and np.allclose(
        sum(actual_counts), transition_counts / total
    )


def test_long_chain_with_small_potentials_does_not_underflow():
    transitions, emissions = _make_random_model(4, 0)
    emissions[:, 1:] *= 1e-20
    observations = np.append(np.random.default_rng(0).integers(1, 5, 30_000), 0)
    log_alpha = np.log(transitions[0] * emissions[:, observations[0]])
    for observed in observations[1:-1]:
        log_alpha = np.logaddexp.reduce(
            log_alpha[:, None] + np.log(transitions)
        ) + np.log(emissions[:, observed])
    chain = MarkovChain(
        observations, transitions, lambda observed: emissions[:, observed]
    )
    assert chain.log_scales().sum() == pytest.approx(
        np.logaddexp.reduce(log_alpha + np.log(transitions[:, 0])), rel=1e-10
    )
