"""Derive weak span labels from document-level labels, for corpora without word-level annotations.

A cue is a word or stem that occurs almost exclusively in flagged documents, at a statistically significant rate.
Words that match a cue in a flagged document are labelled positive, and all others negative. No word list is built in.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log, try_divide, when, xxhash64

from reelmart.functions.ratings import sum_columns
from reelmart.llm.batches import apply_in_chunks, iter_row_chunks
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.crf import SPANS_TYPE, WordFeatures
from reelmart.llm.words import hash_ngrams
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import materialize, with_row_keys

# Maximum number of labelled ids per class (unflagged, flagged), sampled by a hash of the id.
MAX_LABELS = (20_000, 4_000)
MAX_CUES = 50_000
# A cue's minimum number of flagged documents, and the minimum fraction of its uses that are in flagged documents.
# It must also occur in more flagged than unflagged documents.
MIN_FLAGGED, MIN_PRECISION = 3, 0.85
# Log-likelihood ratio threshold, which fewer than 1 in 20,000 words reach by chance.
MIN_G_STATISTIC = 10.0

_PHRASE_WORDS = 3
_SKETCH_SIZE = 16
_MIN_NEW_SHARE = 0.7
_COUNT_CHUNK_BYTES = 2 << 20
# `uses` counts the distinct (document, word) pairs that match a cue.
_COUNT_COLUMNS = ("uses", "flagged_uses", "documents", "flagged_documents")


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_labels: tuple[int, int]
) -> DataFrame:
    sampled_labels_df = union_by_name(
        labels.filter(col("label") == label).orderBy(xxhash64("doc_id")).limit(limit)
        for label, limit in enumerate(max_labels)
    )
    return with_row_keys(
        documents.select(doc_id(), whole_text()).join(
            broadcast(sampled_labels_df), "doc_id"
        ),
        "row",
    )


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return a bottom-k MinHash sketch of each text's n-grams, or of its words if it is too short for an n-gram."""
    words = WordFeatures(texts)
    hashes, text_indices = hash_ngrams(words.hashes, words.text_of, _PHRASE_WORDS)
    ngrams_by_text = np.split(
        hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    hashes_by_text = (
        ngrams if len(ngrams) else unigrams
        for ngrams, unigrams in zip(
            ngrams_by_text, np.split(words.hashes, words.offsets[1:])
        )
    )
    return pa.array(
        [
            np.unique(text_hashes)[:_SKETCH_SIZE].view(np.int64)
            for text_hashes in hashes_by_text
        ],
        pa.list_(pa.int64()),
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates within each class. Otherwise every rare word in a heavily duplicated text becomes a cue."""
    sketches_df = sample_df.withColumn(
        "sketch",
        apply_in_chunks(_compute_minhash_sketches, col("text"), "array<bigint>"),
    )
    ngrams_df = sketches_df.selectExpr(
        "label",
        "explode(sketch) AS phrase",
        "(doc_id, row, size(sketch) AS size) AS owner",
    )
    first_seen_counts_df = (
        ngrams_df.groupBy("label", "phrase")
        .agg(F.min("owner").alias("owner"))
        .groupBy("owner")
        .count()
    )
    retained_keys_df = first_seen_counts_df.filter(
        col("count") >= _MIN_NEW_SHARE * col("owner.size")
    ).select("owner.row")
    return lookup_join(
        sample_df, materialize(retained_keys_df), "row", "left_semi", spread_by="row"
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches, size=_COUNT_CHUNK_BYTES):
        words = WordFeatures(chunk["text"])
        _, word_indices = np.unique(
            words.hashes + words.text_of.astype(np.uint64), return_index=True
        )
        text_indices = words.text_of[word_indices]
        is_flagged = chunk["label"].to_numpy()[text_indices] == 1
        for hashes in words.lexical_features():
            cues, cue_indices = np.unique(hashes[word_indices], return_inverse=True)
            _, first_in_doc = np.unique(
                text_indices * len(cues) + cue_indices, return_index=True
            )
            indices_by_metric = (
                cue_indices,
                cue_indices[is_flagged],
                cue_indices[first_in_doc],
                cue_indices[first_in_doc][is_flagged[first_in_doc]],
            )
            counts = (
                np.bincount(indices, minlength=len(cues))
                for indices in indices_by_metric
            )
            yield pa.record_batch(
                [cues.view(np.int64), *counts], ["cue", *_COUNT_COLUMNS]
            )


def _select_cue_hashes(examples_df: DataFrame) -> np.ndarray:
    """Return the cue hashes, selected by a G-test of each candidate's flagged uses against the overall base rate."""
    schema = ", ".join(f"{name} BIGINT" for name in ("cue", *_COUNT_COLUMNS))
    partial_counts_df = examples_df.select("text", "label").mapInArrow(
        _count_word_occurrences, schema
    )
    counts_df = materialize(
        partial_counts_df.groupBy("cue").agg(*sum_columns(*_COUNT_COLUMNS))
    )
    uses, flagged_uses, documents, flagged_documents = map(col, _COUNT_COLUMNS)
    (base_rate,) = counts_df.agg(try_divide(F.sum(flagged_uses), F.sum(uses))).first()
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (uses * expected_rate))).otherwise(
            0
        )
        for observed, expected_rate in (
            (flagged_uses, base_rate),
            (uses - flagged_uses, 1 - base_rate),
        )
    )
    has_support = (flagged_documents >= MIN_FLAGGED) & (
        2 * flagged_documents > documents
    )
    cues_df = counts_df.filter(
        has_support
        & (flagged_uses >= max(base_rate, MIN_PRECISION) * uses)
        & (log_likelihood_ratio >= MIN_G_STATISTIC)
    )
    return (
        cues_df.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(MAX_CUES)
        .toArrow()["cue"]
        .to_numpy()
        .view(np.uint64)
    )


def spans_from_labels(
    documents: DataFrame, labels: DataFrame, max_labels: tuple[int, int] = MAX_LABELS
) -> DataFrame:
    """Build (text, spans) training examples from a sample of at most `max_labels` (doc_id, label) pairs per class.

    Near-duplicates count once. Flagged documents without a cue are dropped, since their offending spans are unknown.
    No cues are found unless both classes have examples.
    """
    examples_df = _deduplicate_examples(
        _sample_labelled_documents(documents, labels, max_labels)
    )
    cues = _select_cue_hashes(examples_df)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = WordFeatures(texts)
        return words.spans(np.isin(words.lexical_features(), cues).any(axis=0))

    annotated_df = examples_df.withColumn(
        "spans",
        apply_in_chunks(find_cue_spans, expr("IF(label = 1, text, '')"), SPANS_TYPE),
    )
    return (
        materialize(annotated_df)
        .filter("label = 0 OR size(spans) > 0")
        .select("text", "spans")
    )
