"""A linear-chain conditional random field (Lafferty et al., 2001) that tags words inside (1) or outside (0) a span."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.batches import build_list_array, owners, build_struct_array
from reelmart.llm.chains import MarkovChain
from reelmart.llm.words import CharacterBatch, CharClass, mix_hashes

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
# Word prefixes of these lengths are also features, so that inflected forms share weights.
STEM_LENGTHS = (4, 5, 6, 7)
L2_PENALTY = 0.05
# Training stops when the relative improvement in the loss falls below this threshold.
TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10
_MAX_LOG_ODDS = 30


class WordFeatures:
    """Character offsets and hashed features for the words (alphanumeric runs) in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._characters = CharacterBatch(texts)
        self._starts, self._ends, self.offsets = self._characters.runs(CharClass.DIGIT)
        self.text_of = owners(self.offsets)
        self.hashes = self._characters.hashes(self._starts, self._ends)

    def lexical_features(self) -> list[np.ndarray]:
        """Return hashes of each word and its prefixes. A word no longer than the prefix length is used in full."""
        features = [self.hashes]
        for length in STEM_LENGTHS:
            ends = np.minimum(self._ends, self._starts + length)
            features.append(
                self._characters.hashes(self._starts, ends)
                + (ends < self._ends)
                + np.uint64(2 * length)
            )
        return features

    def features(self) -> list[np.ndarray]:
        """Return the lexical features plus hashes of the previous and next words."""
        prev_hashes = np.zeros_like(self.hashes)
        next_hashes = np.zeros_like(self.hashes)
        same_text = self.text_of[1:] == self.text_of[:-1]
        prev_hashes[1:], next_hashes[:-1] = (
            self.hashes[:-1] * same_text,
            self.hashes[1:] * same_text,
        )
        return [
            *self.lexical_features(),
            mix_hashes(prev_hashes + 1),
            mix_hashes(next_hashes + 2),
        ]

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words that overlap any (start, end) span of their text."""
        flat = spans.flatten()
        text_idx = pc.list_parent_indices(spans).to_numpy()
        lower = self._characters.offsets[text_idx]
        upper = self._characters.offsets[text_idx + 1]
        start, end = (
            np.clip(lower + flat.field(name).to_numpy(), lower, upper)
            for name in ("start", "end")
        )
        first_word = np.searchsorted(self._ends, start, side="right")
        end_word = np.searchsorted(self._starts, end)
        opened, closed = (
            np.bincount(idx[start < end], minlength=len(self.hashes) + 1)
            for idx in (first_word, end_word)
        )
        return np.cumsum(opened - closed)[:-1] > 0

    def extents(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to (start, end) character offsets within each text."""
        text_starts = self._characters.offsets[self.text_of[first]]
        return self._starts[first] - text_starts, self._ends[last] - text_starts

    def spans(self, tagged: np.ndarray) -> pa.Array:
        """Return the (start, end) spans of consecutive tagged words in each text."""
        continues = np.zeros(len(tagged) + 1, bool)
        continues[1:-1] = (
            tagged[1:] & tagged[:-1] & (self.text_of[1:] == self.text_of[:-1])
        )
        first = np.flatnonzero(tagged & ~continues[:-1])
        last = np.flatnonzero(tagged & ~continues[1:])
        start, end = self.extents(first, last)
        return build_list_array(
            build_struct_array(start=start, end=end),
            np.searchsorted(first, self.offsets),
        )


def _lookup_feature_indices(words: WordFeatures, vocab: np.ndarray) -> list[np.ndarray]:
    """Return each feature's index in `vocab`. Unknown features map to `len(vocab)`."""
    return [
        pc.index_in(hashes, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
        for hashes in words.features()
    ]


@dataclass(frozen=True)
class Tagger:
    """A binary CRF with a tag 1 weight per known feature, and transition weights that include the bias.

    Each text is implicitly padded with tag 0 at both ends.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def chain(
        self, words: WordFeatures, feature_indices: list[np.ndarray]
    ) -> MarkovChain:
        scores = sum(map(np.append(self.weights, 0).take, feature_indices))
        odds, transitions = (
            np.exp(x.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
            for x in (scores, self.transitions)
        )
        with_boundaries = np.insert(odds, words.offsets[1:], 0)
        return MarkovChain(
            with_boundaries, transitions, lambda x: np.array((np.ones(len(x)), x))
        )

    def marginals(self, words: WordFeatures) -> np.ndarray:
        """Return each word's probability of tag 1, marginalised over all tag sequences for its text."""
        posteriors = self.chain(
            words, _lookup_feature_indices(words, self.features)
        ).posteriors()
        return _drop_boundaries(
            np.concatenate([marginals[1] for _, marginals, _ in posteriors]), words
        )


def _drop_boundaries(values: np.ndarray, words: WordFeatures) -> np.ndarray:
    return values[np.arange(len(words.text_of)) + words.text_of]


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Return the minimiser of a strictly convex, positive function using L-BFGS with backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= (
            np.dot(*history[-1]) / np.square(history[-1][1]).sum()
            if history
            else 1 / np.linalg.norm(gradient)
        )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        while (candidate := objective(point + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - candidate[0] <= TOLERANCE * abs(loss):
            break
        history.append((direction, candidate[1] - gradient))
        point, (loss, gradient) = point + direction, candidate
    return point


def fit_tagger(
    words: WordFeatures, tags: np.ndarray, l2_penalty: float = L2_PENALTY
) -> Tagger:
    """Maximise the L2-regularised conditional likelihood of the tags, using only features seen on tagged words."""
    vocab = np.unique([hashes[tags] for hashes in words.features()])
    if not tags.any():
        return Tagger(vocab, np.zeros(0), np.tile([0.0, -_MAX_LOG_ODDS], (2, 1)))
    feature_indices = _lookup_feature_indices(words, vocab)

    def count_features(
        tag_probs: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        feature_counts = sum(
            np.bincount(column, tag_probs, len(vocab) + 1) for column in feature_indices
        )
        return np.append(feature_counts[:-1], transition_counts)

    def build_tagger(parameters: np.ndarray) -> Tagger:
        return Tagger(vocab, parameters[:-4], parameters[-4:].reshape(2, 2))

    padded_tags = np.insert(tags.astype(int), words.offsets, 0)
    observed = count_features(
        tags, np.bincount(2 * padded_tags[:-1] + padded_tags[1:], minlength=4)
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        chain = build_tagger(parameters).chain(words, feature_indices)
        _, marginals, transition_counts = zip(*chain.posteriors())
        expected = count_features(
            _drop_boundaries(np.hstack(marginals)[1], words), sum(transition_counts)
        )
        loss = (
            chain.log_scales().sum()
            - observed @ parameters
            + l2_penalty * (parameters @ parameters) / 2
        )
        return loss, expected - observed + l2_penalty * parameters

    return build_tagger(minimise_lbfgs(objective, np.zeros(len(observed))))
