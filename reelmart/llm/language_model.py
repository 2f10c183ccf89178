"""Score texts with a hidden Markov language model over the full vocabulary of a corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended to each text.
A state emits a symbol, and a symbol emits a word. Frequent words get dedicated symbols; the rest share one symbol
per spelling class, with probabilities proportional to their smoothed corpus counts. This keeps the HMM parameter
matrices bounded in size, while the vocabulary stays in a Spark table that can grow without limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    octet_length,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.batches import (
    concat_binary_by_offsets,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    iter_row_chunks,
    share,
    build_struct_array,
)
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.hmm import (
    END_SYMBOL,
    SYMBOL,
    HiddenMarkovModel,
    baum_welch,
    decode_symbols,
)
from reelmart.llm.words import split_lowercase_words
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import materialize, with_row_keys

STATES = 7
FIRST_PASS_STEPS, FULL_PASSES = 6, 1
# Additive smoothing pseudocount for every word, including the unknown word.
SMOOTHING = 0.1
SPELLING_CLASSES = 4093
OWN_SYMBOLS, MIN_OWN_COUNT = 8192, 5
# Counts for up to this many short, frequent words are broadcast (16 MiB at most). The rest are looked up by join.
COMMON_WORDS, COMMON_WORD_BYTES = 1 << 18, 64

# Each chunk builds its own hash table, so these chunk sizes are larger than usual.
_COUNTED_BYTES, _ENCODED_BYTES = 16 << 20, 6 << 20


def _spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte to a 1-based spelling class symbol."""
    data, offsets = flatten_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    hashes = (
        data[first] * np.int64(65599)
        + data[np.minimum(first + 1, last)] * np.int64(257)
        + data[last]
    )
    return 1 + hashes % SPELLING_CLASSES


@dataclass(frozen=True)
class Alphabet:
    """Common words by descending count, and smoothed symbol counts. The first `own` words have dedicated symbols."""

    common: pa.Array
    counts: np.ndarray
    own: int
    masses: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in `common`. Other words map to `len(common)`."""
        return pc.index_in(words, self.common).fill_null(len(self.common)).to_numpy()

    def encode(
        self, words: pa.Array, places: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        symbols = np.where(
            places < self.own, 1 + SPELLING_CLASSES + places, _spelling_classes(words)
        ).astype(SYMBOL)
        return concat_binary_by_offsets(
            np.insert(symbols, offsets[1:], END_SYMBOL),
            offsets + np.arange(len(offsets)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `vocabulary` holds training word counts; `n_tokens` and `n_distinct` include the end token."""

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    states: HiddenMarkovModel


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct word with its spelling class and count. Map-side aggregation avoids hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, size=_COUNTED_BYTES):
            words, counts = pc.value_counts(
                split_lowercase_words(chunk["text"])[0]
            ).flatten()
            yield pa.record_batch(
                {"word": words, "spelling": _spelling_classes(words), "count": counts}
            )

    partial = documents.select(whole_text()).mapInArrow(
        count_partition, "word STRING, spelling BIGINT, count BIGINT"
    )
    return (
        partial.repartition("word")
        .groupBy("word", "spelling")
        .agg(F.sum("count").alias("count"))
    )


def _build_alphabet(vocabulary: DataFrame, classes: pa.Table, n_texts: int) -> Alphabet:
    candidates = vocabulary.filter(
        (col("count") > 1) & (octet_length("word") <= COMMON_WORD_BYTES)
    )
    by_count = candidates.groupBy("count").agg(count("*").alias("words"))
    histogram = by_count.orderBy(desc("count")).limit(COMMON_WORDS + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > COMMON_WORDS
    ]
    common = candidates.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    counts = common["count"].to_numpy()
    n_dedicated = min(OWN_SYMBOLS, int((counts >= MIN_OWN_COUNT).sum()))

    masses = np.full(1 + SPELLING_CLASSES, SMOOTHING)
    masses[END_SYMBOL] += n_texts
    masses[classes["spelling"].to_numpy()] += (
        classes["tokens"].to_numpy() + SMOOTHING * classes["words"].to_numpy()
    )
    np.subtract.at(
        masses,
        common["spelling"].to_numpy()[:n_dedicated],
        counts[:n_dedicated] + SMOOTHING,
    )
    return Alphabet(
        common["word"].combine_chunks(),
        counts,
        n_dedicated,
        np.append(masses, counts[:n_dedicated] + SMOOTHING),
    )


def fit_language_model(
    documents: DataFrame,
    states: int = STATES,
    first_pass_steps: int = FIRST_PASS_STEPS,
    full_passes: int = FULL_PASSES,
) -> LanguageModel:
    """Build the vocabulary, then train the HMM on all rows with the given schedule (see `baum_welch`).

    Rows are not deduplicated. Empty input produces a model with an empty vocabulary.
    """
    vocabulary = materialize(count_words(documents))
    n_texts = documents.count()
    classes = (
        vocabulary.groupBy("spelling")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    alphabet = _build_alphabet(vocabulary, classes, n_texts)
    broadcast = share(
        documents.sparkSession,
        replace(alphabet, common=alphabet.common[: alphabet.own]),
    )

    def encode(texts: pa.Array) -> pa.Array:
        words, offsets = split_lowercase_words(texts)
        return broadcast.value.encode(words, broadcast.value.places(words), offsets)

    symbols = apply_in_chunks(encode, whole_text(), "binary", _ENCODED_BYTES).alias(
        "symbols"
    )
    encoded = materialize(
        documents.select(symbols, xxhash64(doc_id(), whole_text()).alias("draw"))
    )
    hmm = baum_welch(
        encoded,
        alphabet.masses / alphabet.masses.sum(),
        states,
        first_pass_steps,
        full_passes,
    )
    n_words, n_distinct = (
        int(classes[name].to_numpy().sum()) for name in ("tokens", "words")
    )
    return LanguageModel(
        vocabulary,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
        alphabet,
        hmm,
    )


def _score_with_common_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Run the forward algorithm, provisionally scoring words outside the common vocabulary as unknown."""
    broadcast = share(documents.sparkSession, (model.alphabet, model.states))
    n_texts = model.n_texts

    def score(texts: pa.Array) -> pa.Array:
        alphabet, hmm = broadcast.value
        words, offsets = split_lowercase_words(texts)
        word_indices = alphabet.places(words)
        encoded = alphabet.encode(words, word_indices, offsets)
        is_rare = word_indices == len(alphabet.common)
        symbols, symbol_offsets = decode_symbols(encoded)
        counts = np.insert(
            np.append(alphabet.counts, 0)[word_indices], offsets[1:], n_texts
        )
        log_masses = np.add.reduceat(
            np.log10(alphabet.masses)[symbols], symbol_offsets[:-1]
        )
        return build_struct_array(
            n_tokens=np.diff(symbol_offsets),
            n_known=np.diff(lengths_to_offsets(counts > 0)[symbol_offsets]),
            log_counts=np.add.reduceat(
                np.log10(counts + SMOOTHING), symbol_offsets[:-1]
            ),
            log_symbols=hmm.log_likelihoods(encoded) / np.log(10) - log_masses,
            rare=build_list_array(
                words.filter(is_rare), lengths_to_offsets(is_rare)[offsets]
            ),
        )

    schema = "struct<n_tokens:bigint,n_known:bigint,log_counts:double,log_symbols:double,rare:array<string>>"
    scored = documents.select(
        doc_id(),
        apply_in_chunks(score, whole_text(), schema, _ENCODED_BYTES).alias("scored"),
    )
    return with_row_keys(scored.select("doc_id", "scored.*"), "row")


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities for each row.

    `score` is the HMM likelihood, summed exactly over all state paths. `base_score` is the smoothed unigram
    baseline, so the difference measures the contribution of context. An empty or NULL text has only the end token.
    """
    scored = _score_with_common_words(documents, model)
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_counts = lookup_join(
        rare_words, model.vocabulary.select("word", "count"), "word", spread_by="row"
    )
    corrections = rare_counts.groupBy("row").agg(
        count("*").alias("known"),
        F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
    )
    log_counts = col("log_counts") + zeroifnull("gain")
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_symbols")).alias("score"),
    )
