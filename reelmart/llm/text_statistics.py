"""Language-agnostic, document-level text statistics, transformed to be approximately Gaussian."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reelmart.llm.batches import build_list_array, owners, apply_in_chunks
from reelmart.llm.words import CharacterBatch, CharClass, hash_ngrams

SHORT_WORD, LONG_WORD, PHRASE_WORDS = 3, 20, 4

STATISTIC_NAMES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "short_words",
    "long_words",
    "stutters",
    "distinct_words",
    "repeated_phrases",
)


def _distinct(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct hashes in each text."""
    index_bits = num_texts.bit_length()
    keys = np.sort(hashes >> index_bits << index_bits | text_indices.astype(np.uint64))
    is_first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount(
        (keys[is_first] & ((1 << index_bits) - 1)).astype(np.int64), minlength=num_texts
    )


def _share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to the proportion `counts / totals`."""
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per `STATISTIC_NAMES` entry: log sizes, then transformed proportions."""
    characters = CharacterBatch(texts)
    num_texts = len(texts)
    bin_indices = owners(characters.offsets) * len(CharClass) + characters.kinds
    class_counts = np.bincount(
        bin_indices, minlength=num_texts * len(CharClass)
    ).reshape(num_texts, -1)
    visible_chars = class_counts[:, : CharClass.SPACE].sum(axis=1)
    word_chars = class_counts[:, : CharClass.PUNCTUATION].sum(axis=1)

    starts, ends, offsets = characters.runs(CharClass.DIGIT)
    word_counts = np.diff(offsets)
    text_indices = owners(offsets)
    hashes = characters.hashes(starts, ends)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ngram_counts = np.maximum(word_counts - PHRASE_WORDS + 1, 0)
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log((word_chars + 1) / (word_counts + 1)),
            np.log1p(word_counts / (class_counts[:, CharClass.NEWLINE] + 1)),
            _share(
                class_counts[:, CharClass.CAPITAL : CharClass.SPACE],
                visible_chars[:, None],
            ),
            _share(
                np.bincount(
                    text_indices[ends - starts <= SHORT_WORD], minlength=num_texts
                ),
                word_counts,
            ),
            _share(
                np.bincount(
                    text_indices[ends - starts > LONG_WORD], minlength=num_texts
                ),
                word_counts,
            ),
            _share(
                np.bincount(text_indices[1:][repeats_previous], minlength=num_texts),
                word_counts,
            ),
            _share(_distinct(hashes, text_indices, num_texts), word_counts),
            _share(
                ngram_counts
                - _distinct(
                    *hash_ngrams(hashes, text_indices, PHRASE_WORDS), num_texts
                ),
                ngram_counts,
            ),
        ]
    )


def text_statistics_column(text: Column) -> Column:
    """Return the statistics of a text column as an array of doubles."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return build_list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
        )

    return apply_in_chunks(compute_batch_statistics, text, "array<double>")
