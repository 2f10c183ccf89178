"""Exact scaled forward-backward algorithm for hidden Markov models and linear-chain CRFs.

The texts in a chunk are concatenated into one chain, with a boundary observation after each that forces state 0.
To vectorize well over both many short texts and a single long one, the chain is split into lanes: contiguous
segments processed in lockstep. Each lane is first reduced to one transfer matrix. A prefix product over these
matrices gives the exact incoming message for every lane, after which the lanes can be processed independently.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

MAX_LANE_LENGTH = 512
# Limit on lanes * states for which forward messages are held in memory, regardless of chain length.
GROUP_WIDTH = 4096
# A product of this many potentials is far from overflowing or underflowing a double.
_STEPS_BETWEEN_SCALING = 4


def _propagate_messages(message: np.ndarray, transfers: np.ndarray) -> np.ndarray:
    """Propagate an initial message and return the scaled input to each transfer matrix, one per column."""
    messages = np.empty((len(message), len(transfers)))
    for lane, transfer in enumerate(transfers):
        messages[:, lane] = message
        message = transfer @ message
        message /= message.sum()
    return messages


class MarkovChain:
    """A chain that starts in state 0 and ends with a boundary observation.

    `transitions[i, j]` is the transition weight from state i to state j. `potentials` maps n observations
    to a (states, n) array of their weights in each state.
    """

    def __init__(
        self,
        observations: np.ndarray,
        transitions: np.ndarray,
        potentials: Callable[[np.ndarray], np.ndarray],
    ):
        self._length = len(observations)
        self._transitions = transitions
        self._potentials = potentials
        self._states = len(transitions)
        num_steps = min(MAX_LANE_LENGTH, math.isqrt(self._length))
        padded = np.pad(observations, (0, -self._length % num_steps), mode="edge")
        self._grid = np.ascontiguousarray(padded.reshape(-1, num_steps).T)
        num_lanes = self._grid.shape[1]
        group_size = math.ceil(
            num_lanes / math.ceil(num_lanes * self._states / GROUP_WIDTH)
        )
        self._groups = [
            slice(start, min(start + group_size, num_lanes))
            for start in range(0, num_lanes, group_size)
        ]
        self._transfers = np.concatenate(
            [self._transfer(group) for group in self._groups]
        )
        self._entering = _propagate_messages(np.eye(self._states)[0], self._transfers)

    def _transfer(self, lanes: slice) -> np.ndarray:
        """Compute each lane's transfer matrix: total path weight by (final state, incoming state), up to scale."""
        path_weights = np.repeat(
            np.eye(self._states)[:, :, None], lanes.stop - lanes.start, axis=2
        )
        for step, observations in enumerate(self._grid[:, lanes]):
            path_weights = (
                self._transitions.T @ path_weights.reshape(self._states, -1)
            ).reshape(path_weights.shape)
            weights = self._potentials(observations)
            if step % _STEPS_BETWEEN_SCALING == 0:
                weights = weights / path_weights.sum(axis=(0, 1))
            path_weights *= weights[:, None, :]
        return path_weights.transpose(2, 0, 1)

    def _forward(
        self, lanes: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the potentials, the normalized forward message and its normalization constant for each step."""
        alpha = self._entering[:, lanes]
        for observations in self._grid[:, lanes]:
            weights = self._potentials(observations)
            alpha = self._transitions.T @ alpha
            alpha *= weights
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            yield weights, alpha, scale

    def log_scales(self) -> np.ndarray:
        """Return the log scaling factor of each observation. A text's values sum to its log partition function."""
        scales = [
            np.array([scale for _, _, scale in self._forward(lanes)]).T.ravel()
            for lanes in self._groups
        ]
        return np.log(np.concatenate(scales)[: self._length])

    def posteriors(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield spans of the chain, each with its (states, n) marginals and expected transition counts."""
        backward_messages = _propagate_messages(
            np.ones(self._states), self._transfers[::-1].transpose(0, 2, 1)
        )[:, ::-1]
        num_steps = len(self._grid)
        for lanes in self._groups:
            weights, alphas, scales = zip(*self._forward(lanes))
            alphas = (self._entering[:, lanes], *alphas)
            beta = backward_messages[:, lanes] / (
                backward_messages[:, lanes] * alphas[-1]
            ).sum(axis=0)
            marginals = np.empty((num_steps, *beta.shape))
            transition_counts = np.zeros_like(self._transitions)
            for step in reversed(range(num_steps)):
                np.multiply(alphas[step + 1], beta, out=marginals[step])
                beta *= weights[step]
                beta *= 1 / scales[step]
                transition_counts += alphas[step] @ beta.T
                beta = self._transitions @ beta
            span = slice(
                lanes.start * num_steps, min(lanes.stop * num_steps, self._length)
            )
            transition_counts *= self._transitions
            transition_counts[0, 0] = max(
                transition_counts[0, 0] - (lanes.stop * num_steps - span.stop), 0
            )
            ordered_marginals = marginals.transpose(1, 2, 0).reshape(self._states, -1)
            yield span, ordered_marginals[
                :, : span.stop - span.start
            ], transition_counts
