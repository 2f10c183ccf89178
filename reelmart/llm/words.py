"""Vectorized word and character operations on batches of texts."""

import unicodedata
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.batches import flatten_bytes, lengths_to_offsets

# 2^64 divided by the golden ratio. The multiplier is odd, so it is invertible modulo 2^64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 64)


class CharClass(IntEnum):
    """Character classes. Values up to DIGIT are word characters; values from SPACE onward are whitespace."""

    LETTER, CAPITAL, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL, SPACE, NEWLINE = range(8)


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if character.isspace():
        return CharClass.NEWLINE if character == "\n" else CharClass.SPACE
    if category[0] in "LM":
        return CharClass.CAPITAL if category == "Lu" else CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if category[0] == "P" and character not in "#%&*@\\_":
        return CharClass.EXCLAMATION if character == "!" else CharClass.PUNCTUATION
    return CharClass.SYMBOL


# Covers the first two Unicode planes. Higher code points are clipped to the last entry, an ideograph.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(0x20001)], np.uint8
)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return a flat array of words and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[offsets]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that the high bits depend on every input bit."""
    return (hashes ^ (hashes >> 32)) * np.uint64(HASH_MULTIPLIER)


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word n-gram, excluding n-grams that cross a text boundary."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(ngram_count, np.uint64)
    for shift in range(ngram_size):
        hashes = mix_hashes(hashes + word_hashes[shift : shift + ngram_count])
    in_same_text = text_indices[:ngram_count] == text_indices[ngram_size - 1 :]
    return hashes[in_same_text], text_indices[:ngram_count][in_same_text]


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class CharacterBatch:
    """A batch of texts flattened into one character sequence. `offsets` holds the start of each text."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.kinds = _CHAR_CLASS_TABLE.take(_code_points(texts), mode="clip")

    def runs(self, max_class: CharClass) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return starts and ends of maximal runs of classes up to `max_class`, and each text's offset into the runs."""
        in_run = np.concatenate(([False], self.kinds <= int(max_class), [False]))
        continues_run = in_run[:-1] & in_run[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_run[1:] & ~continues_run)
        ends = np.flatnonzero(in_run[:-1] & ~continues_run)
        return starts, ends, np.searchsorted(starts, self.offsets)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        lowercase_codes = _code_points(pc.utf8_lower(self._texts))
        terms = _powers(HASH_MULTIPLIER, len(lowercase_codes) + 1)
        terms[1:] *= lowercase_codes
        return np.cumsum(terms, out=terms), _powers(
            _HASH_MULTIPLIER_INVERSE, len(terms)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit rolling hash of each character range."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
