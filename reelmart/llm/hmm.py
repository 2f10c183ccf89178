"""A discrete hidden Markov model, with Baum-Welch training that aggregates expected counts across partitions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from reelmart.llm.batches import flatten_bytes, iter_chunk_slices, sum_batch_vectors
from reelmart.llm.chains import MarkovChain

SYMBOL = np.dtype("<u2")
END_SYMBOL = 0
# Pseudocount added to each symbol, split across the states in proportion to their occupancy.
EMISSION_PRIOR = 1.0
TRANSITION_PRIOR = 0.1
_INITIAL_SELF_TRANSITION_PROB = 0.98


def decode_symbols(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat symbol array and each value's offset in it."""
    data, offsets = flatten_bytes(encoded)
    return data.view(SYMBOL), offsets // SYMBOL.itemsize


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM where only state 0 emits END_SYMBOL, its sole output, so `transitions[0]` is the initial distribution."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, trans_counts: np.ndarray, emit_counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, splitting each symbol's overall frequency across states by their smoothed emission counts."""
        latent = emit_counts[1:, 1:]
        occupancy = (latent.sum(axis=1, keepdims=True) + 1) / (
            latent.sum() + len(latent)
        )
        responsibilities = (latent + EMISSION_PRIOR * occupancy) / (
            latent.sum(axis=0) + EMISSION_PRIOR
        )
        emissions = np.zeros_like(emit_counts)
        emissions[0, END_SYMBOL] = 1
        emissions[1:, 1:] = frequencies[1:] * responsibilities
        return cls(
            *(
                rows / rows.sum(axis=1, keepdims=True)
                for rows in (trans_counts + TRANSITION_PRIOR, emissions)
            )
        )

    @classmethod
    def initial(
        cls, states: int, frequencies: np.ndarray, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with high self-transition probabilities, and random emissions to break symmetry."""
        trans_counts = np.ones((states + 1, states + 1))
        trans_counts[1:, 1:] += (
            np.eye(states)
            * states
            * _INITIAL_SELF_TRANSITION_PROB
            / (1 - _INITIAL_SELF_TRANSITION_PROB)
        )
        emit_counts = np.random.default_rng(seed).gamma(
            4, size=(states + 1, len(frequencies))
        )
        return cls.from_counts(trans_counts, emit_counts, frequencies)

    def _chain(self, symbols: np.ndarray) -> MarkovChain:
        return MarkovChain(
            symbols,
            self.transitions,
            lambda observed: self.emissions.take(observed, axis=1),
        )

    def log_likelihoods(self, encoded: pa.Array) -> np.ndarray:
        """Return the natural log-likelihood of each symbol sequence. Sequences must end with END_SYMBOL."""
        symbols, offsets = decode_symbols(encoded)
        return np.add.reduceat(self._chain(symbols).log_scales(), offsets[:-1])

    def expected_counts(self, encoded: pa.Array) -> np.ndarray:
        """Run the E-step, returning one row per state: expected transition counts followed by emission counts."""
        trans_counts, emit_counts = np.zeros_like(self.transitions), np.zeros_like(
            self.emissions
        )
        for chunk in iter_chunk_slices(encoded):
            symbols = decode_symbols(encoded[chunk])[0].astype(np.intp)
            for segment, marginals, segment_trans_counts in self._chain(
                symbols
            ).posteriors():
                trans_counts += segment_trans_counts
                emit_counts += [
                    np.bincount(symbols[segment], weights, emit_counts.shape[1])
                    for weights in marginals
                ]
        return np.hstack([trans_counts, emit_counts])


def baum_welch(
    texts: DataFrame,
    frequencies: np.ndarray,
    states: int,
    first_pass_steps: int,
    full_passes: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train an HMM on the `symbols` column of all rows. `frequencies` holds the marginal symbol probabilities.

    The first pass splits the rows into mini-batches by the integer `draw` column and updates the model after each
    (stepwise EM; Liang and Klein, 2009). This moves away from the near-uniform initialisation in a single pass.
    """
    model = HiddenMarkovModel.initial(states, frequencies, seed)
    mini_batches = [
        texts.filter(pmod("draw", lit(first_pass_steps)) == step)
        for step in range(first_pass_steps)
    ]
    counts = np.zeros((states + 1, states + 1 + len(frequencies)))
    for df in [*mini_batches, *[texts] * full_passes]:

        def run_e_step(
            batch: pa.RecordBatch, model: HiddenMarkovModel = model
        ) -> np.ndarray:
            return model.expected_counts(batch["symbols"]).ravel()

        decayed_counts = 0 if df is texts else counts / 4
        counts = decayed_counts + sum_batch_vectors(
            df.select("symbols"), run_e_step, counts.size
        ).reshape(counts.shape)
        model = HiddenMarkovModel.from_counts(
            *np.hsplit(counts, [states + 1]), frequencies
        )
    return model
