"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Texts are normalised to words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A window is `window_words` consecutive words of a benchmark text, or the whole text if it is shorter. Each word is
encoded as one character, which makes the automaton several times smaller than a character-level one and gives word
offsets directly. Encodings can collide, so each match is verified against the window's exact words.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.llm.batches import apply_in_chunks, share
from reelmart.llm.columns import doc_id, whole_text
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import materialize, with_row_keys

WINDOW_WORDS = 10
# Approximate limit on the window text per automaton. Its in-memory size is roughly ten times larger.
MAX_AUTOMATON_BYTES = 64 << 20

_ENCODING_ALPHABET = [chr(ord("0") + i) for i in range(64)]
_UNKNOWN_WORD = " "
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def _split_normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


class WindowMatcher:
    """An Aho-Corasick matcher built from (window, item_id) pairs."""

    def __init__(self, windows: Iterable[tuple[bytes, str | None]]):
        self._letter_of: dict[bytes, str] = {}
        self._items: dict[bytes, list[str | None]] = defaultdict(list)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for window, item_id in windows:
            words = window.split()
            for word in words:
                self._letter_of.setdefault(
                    word,
                    _ENCODING_ALPHABET[len(self._letter_of) % len(_ENCODING_ALPHABET)],
                )
            self._items[window].append(item_id)
            self._automaton.add_word(self._spelt(words))
        self._automaton.make_automaton()

    def _spelt(self, words: list[bytes]) -> str:
        return "".join(map(self._letter_of.get, words, repeat(_UNKNOWN_WORD)))

    def scan(self, text: str) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Return the word count, matched item ids, and merged match spans with word and character offsets."""
        words = _split_normalised_words(text)
        matched_windows = set()
        runs = []
        for last, length in (
            self._automaton.iter(self._spelt(words)) if self._items else ()
        ):
            first, end = last + 1 - length, last + 1
            if (window := b" ".join(words[first:end])) in self._items:
                matched_windows.add(window)
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, end))
        endpoints = {idx for first, end in runs for idx in (first, end - 1)}
        offsets = {
            i: word.span()
            for i, word in enumerate(_WORD_PATTERN.finditer(text) if runs else ())
            if i in endpoints
        }
        items = {
            item_id for window in matched_windows for item_id in self._items[window]
        } - {None}
        return (
            len(words),
            sorted(items),
            [
                (first, end, offsets[first][0], offsets[end - 1][1])
                for first, end in runs
            ],
        )


def extract_benchmark_windows(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Extract distinct (window, item_id) pairs from text columns, such as a question and an answer.

    item_id is cast to string. Texts without words produce no windows. Windows with a NULL item_id are still
    matched, but no item is reported for them.
    """

    def build_windows(words: list[bytes]) -> list[bytes]:
        starts = range(max(len(words) - window_words + 1, 1) if words else 0)
        return [b" ".join(words[start : start + window_words]) for start in starts]

    def extract_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_windows(_split_normalised_words(text))
                for text in texts.to_pylist()
            ],
            pa.list_(pa.binary()),
        )

    item_id = F.col("item_id").cast("string")
    texts = benchmark.select(
        item_id, explode(array(*map(whole_text, fields))).alias("text")
    )
    windows = explode(
        apply_in_chunks(extract_windows, F.col("text"), "array<binary>")
    ).alias("window")
    return materialize(texts.select(windows, "item_id").distinct())


def _iter_match_columns(windows: DataFrame, max_bytes: int) -> Iterator[Column]:
    """Yield one match result column per automaton, sharding the windows if they exceed `max_bytes`."""
    (total_bytes,) = windows.agg(
        F.sum(F.length("window") + F.length(concat_ws("", "item_id")))
    ).first()
    n_shards = max(math.ceil((total_bytes or 0) / max_bytes), 1)
    for shard in range(n_shards):
        rows = windows.where(
            pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard
        ).toArrow()
        matcher = share(
            windows.sparkSession, WindowMatcher(zip(*rows.to_pydict().values()))
        )

        def scan(texts: pa.Array, matcher=matcher) -> pa.Array:
            return pa.array(
                [matcher.value.scan(text) for text in texts.to_pylist()],
                _MATCH_RESULT_TYPE,
            )

        yield apply_in_chunks(
            scan, whole_text(), from_arrow_type(_MATCH_RESULT_TYPE).simpleString()
        ).alias("findings")


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = when(last["end_word"] > span["end_word"], last).otherwise(span)
        merged = merged.withField("first_word", last["first_word"]).withField(
            "start", last["start"]
        )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(last["end_word"] >= span["first_word"], extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _add_remaining_matches(
    matches: DataFrame,
    documents: DataFrame,
    match_cols: Sequence[Column],
    digest: Column,
) -> DataFrame:
    """Merge in matches from the remaining automata, deduplicated by text digest before the join."""
    hits = union_by_name(
        materialize(documents.select(digest, col).select("digest", "findings.*"))
        for col in match_cols
    )
    agg_exprs = (
        flatten(collect_set(name)).alias(f"more_{name}")
        for name in ("item_ids", "spans")
    )
    extra_matches = materialize(
        hits.where("size(spans) > 0").groupBy("digest").agg(*agg_exprs)
    )
    joined = lookup_join(
        with_row_keys(matches, "row"), extra_matches, "digest", "left", spread_by="row"
    )
    item_ids, spans = (
        coalesce(concat(name, f"more_{name}"), name) for name in ("item_ids", "spans")
    )
    return joined.withColumns(
        {"item_ids": sort_array(array_distinct(item_ids)), "spans": _merge_spans(spans)}
    )


def find_contamination(
    documents: DataFrame, windows: DataFrame, max_bytes: int = MAX_AUTOMATON_BYTES
) -> DataFrame:
    """Return doc_id, `n_words`, `n_hit`, the sorted matching `item_ids`, and `spans` for each row.

    `n_hit` counts the words covered by any window match. A span is a maximal run of such words, given as half-open
    word offsets (first_word, end_word) and character offsets in the original text (start, end). A NULL text has no
    words. Documents are scanned once without a shuffle, unless the benchmark needs more than one automaton.
    """
    first_col, *remaining_cols = _iter_match_columns(windows, max_bytes)
    digest = sha2(whole_text(), 256).alias("digest")
    matches = documents.select(doc_id(), digest, first_col).select(
        "doc_id", "digest", "findings.*"
    )
    if remaining_cols:
        matches = _add_remaining_matches(matches, documents, remaining_cols, digest)
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return matches.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame, windows: DataFrame, max_bytes: int = MAX_AUTOMATON_BYTES
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    for i, match_col in enumerate(_iter_match_columns(windows, max_bytes)):
        documents = (materialize(documents) if i else documents).where(
            size(match_col["spans"]) == 0
        )
    return documents
