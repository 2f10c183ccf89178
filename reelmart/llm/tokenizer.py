"""Encode full texts as token ids using a pretrained tokenizer file."""

import hashlib
import json
import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from reelmart.llm.batches import (
    concat_binary_by_offsets,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Capacity of the per-process LRU cache of word encodings, in bytes of word text.
WORD_CACHE_BYTES = 3 << 20
# Texts are encoded in chunks of this size. Larger chunks benefit more from word deduplication.
TOKENIZE_CHUNK_BYTES = 4 << 20
# Rank-based merging is quadratic in word length, so long words fall back to `tokenizers`.
LONG_WORD_THRESHOLD = 1024
# Pre-tokenization regex used by byte-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAY_START_WHITE_SPACE = np.isin(
    range(256), [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()]
)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces guaranteed not to precede whitespace, with one entry per byte plus one for the end."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices[~_MAY_START_WHITE_SPACE[data[space_indices + 1]]]] = True
    return mask


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not definition.get("normalizer")
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        token_ids != sorted(set(token_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class _WordEncoder:
    """Byte-level BPE encoder that deduplicates words before encoding.

    Tokens never cross the boundary at a word's leading space, so texts can safely be split there.
    """

    def __init__(self, ranks: dict[bytes, int], encode_text: Callable[[str], bytes]):
        self._by_rank = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encode_text = encode_text
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def _encode_one(self, word: str) -> bytes:
        if len(word) >= LONG_WORD_THRESHOLD:
            return self._encode_text(word)
        return array("I", self._by_rank.encode_ordinary(word)).tobytes()

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words.

        Short words that start at a safe boundary are encoded as one text, then separated using token byte lengths.
        """
        data, offsets = flatten_bytes(words)
        is_batchable = _word_start_mask(data)[offsets[:-1]] & np.isin(
            np.diff(offsets), range(2, LONG_WORD_THRESHOLD)
        )
        batch_bytes, batch_offsets = flatten_bytes(words.filter(is_batchable))
        token_ids = self._by_rank.encode_to_numpy(
            str(batch_bytes, "utf-8"), disallowed_special=()
        )
        batched_ids = concat_binary_by_offsets(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), batch_offsets
            ),
        )
        unbatched_ids = [
            self._encode_one(word.decode())
            for word in words.filter(~is_batchable).to_pylist()
        ]
        order = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(batched_ids) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, pa.array(unbatched_ids, pa.binary())]
        ).take(order)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Update the cache and return token ids for `words`, then for the other cached words, most recent first."""
        all_words = pc.dictionary_encode(pa.concat_arrays([words, self._known_words]))
        source_indices = np.full(len(all_words.dictionary), -1)
        source_indices[all_words.indices[len(words) :].to_numpy()] = np.arange(
            len(self._known_words)
        )
        cache_misses = np.flatnonzero(source_indices < 0)
        source_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(words.take(cache_misses))]
        ).take(source_indices)
        n_retained = np.searchsorted(
            flatten_bytes(all_words.dictionary)[1][1:], WORD_CACHE_BYTES
        )
        self._known_words, self._known_ids = (
            all_words.dictionary[:n_retained],
            token_ids[:n_retained],
        )
        return token_ids

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids as one binary value, and each text's offset into the words."""
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(concat_binary_by_offsets(data, boundaries))
        return self._encode_distinct(words.dictionary).take(
            words.indices
        ), np.searchsorted(boundaries, offsets)


class Tokenizer:
    """Produces the same token ids as the `tokenizers` library for a JSON file, without adding special tokens.

    Special token strings in the input are treated as ordinary text. With a byte-level BPE, each distinct word
    is encoded only once, which is over ten times as fast.
    The file is read on the driver and defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self._definition = path.read_text("utf-8")
        self._ranks = _extract_merge_ranks(json.loads(self._definition))
        self.size = tokenizers.Tokenizer.from_str(self._definition).get_vocab_size()
        self.version = (
            f"{path.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        )

    def __getstate__(self) -> dict:
        """Exclude the cached encoders from pickling so that each process builds its own."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_general", "_by_words")
        }

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._general.encode(text, add_special_tokens=False).ids
        ).tobytes()

    @cached_property
    def _by_words(self) -> _WordEncoder:
        return _WordEncoder(self._ranks, self._encode_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        if self._ranks:
            encoded_parts, text_offsets = self._by_words.encode(texts)
        else:
            encoded_parts = pa.array(
                [self._encode_text(text) for text in texts.to_pylist()],
                pa.large_binary(),
            )
            text_offsets = np.arange(len(texts) + 1)
        data, byte_offsets = flatten_bytes(encoded_parts)
        token_ids = data.view(np.uint32)
        return token_ids, byte_offsets[text_offsets] // token_ids.itemsize

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(self.encode(texts)[1]))

    def pieces(
        self, texts: pa.Array, max_length: int, end_id: int
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the token ids with `end_id` appended to each text, and the pieces that cover those ids in order.

        Only texts with more than `max_length` ids are split. The first piece holds the remainder and the rest are
        full length. Each piece has a `text` index, a `piece` index, a `start` offset within the text and a `length`.
        """
        token_ids, offsets = self.encode(texts)
        n_full_pieces, remainder = np.divmod(np.diff(offsets), max_length)
        text_indices = owners(lengths_to_offsets(n_full_pieces + 1))
        piece_indices = concat_ranges(np.zeros_like(n_full_pieces), n_full_pieces + 1)
        ends = remainder[text_indices] + 1 + piece_indices * max_length
        starts = np.maximum(ends - max_length, 0)
        pieces = {
            "text": text_indices,
            "piece": piece_indices,
            "start": starts,
            "length": ends - starts,
        }
        return np.insert(token_ids, offsets[1:], end_id), pieces
