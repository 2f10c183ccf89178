"""Toxic span detection and document-level toxicity scoring with a linear-chain conditional random field (CRF).

The model is trained on span-annotated texts. If only document labels exist, `span_labels` derives the spans.
A document's score uses its top-k word marginal probabilities, so length alone neither dilutes nor inflates it.
The weight of a single toxic word relative to several is learned from the same examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from reelmart.llm.batches import (
    build_list_array,
    apply_in_chunks,
    iter_row_chunks,
    share,
    build_struct_array,
    sum_batch_vectors,
)
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.crf import (
    SPANS_TYPE,
    Tagger,
    WordFeatures,
    fit_tagger,
    minimise_lbfgs,
)
from reelmart.sources.scratch import materialize

PASSAGE_WORDS = 32
# Approximate size of the tagger's training sample per class (passages with and without a span).
MAX_TRAINING_BYTES = 2 << 20
# Prior for the document-level log odds: the bias, followed by the weights of the top-k marginals.
# Under this prior, a document is toxic if any word has a toxicity probability above 0.5.
PRIOR_WEIGHTS = (-4.0, 8.0, 0.0, 0.0)

_PEAKS, _LEVELS = len(PRIOR_WEIGHTS) - 1, 21
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    document_weights: np.ndarray


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split examples into passages of up to `PASSAGE_WORDS` words, with one tag per word."""
    for chunk in iter_row_chunks(batches):
        words, texts = WordFeatures(chunk["text"]), chunk["text"].to_pylist()
        word_positions = np.arange(len(words.text_of)) - words.offsets[words.text_of]
        boundaries = np.flatnonzero(
            np.append(word_positions % PASSAGE_WORDS == 0, True)
        )
        char_ranges = zip(
            words.text_of[boundaries[:-1]],
            *words.extents(boundaries[:-1], boundaries[1:] - 1),
        )
        passages = pa.array(
            [texts[text_idx][start:end] for text_idx, start, end in char_ranges],
            pa.string(),
        )
        yield pa.record_batch(
            {
                "text": passages,
                "tags": build_list_array(words.within(chunk["spans"]), boundaries),
            }
        )


def _fit_on_passages(examples: DataFrame, max_bytes: int) -> Tagger:
    passages = materialize(
        examples.mapInArrow(_split_into_passages, "text STRING, tags ARRAY<BOOLEAN>")
    )
    has_span = array_contains("tags", True)
    bytes_by_class = dict(
        passages.groupBy(has_span).agg(F.sum(octet_length("text"))).collect()
    )
    sampling_rate = max_bytes / when(has_span, bytes_by_class.get(True, 1)).otherwise(
        bytes_by_class.get(False, 1)
    )
    sample = passages.filter(
        pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
        < sampling_rate * _SAMPLING_BUCKETS
    ).distinct()
    texts, tags = (
        column.combine_chunks() for column in sample.toArrow().sort_by("text").columns
    )
    return fit_tagger(
        WordFeatures(texts), tags.flatten().to_numpy(zero_copy_only=False)
    )


def _top_marginals(marginals: np.ndarray, words: WordFeatures) -> np.ndarray:
    """Return a (k, n_texts) array of each text's top-k marginals, zero-padded for texts with fewer than k words."""
    top_k = np.zeros((_PEAKS, len(words.offsets) - 1))
    remaining = marginals.clip(0, 1)
    for maxima in top_k:
        np.maximum.at(maxima, words.text_of, remaining)
        max_indices = np.flatnonzero(remaining == maxima[words.text_of])
        remaining[max_indices[np.diff(words.text_of[max_indices], prepend=-1) > 0]] = 0
    return top_k


def _fit_document_weights(examples: DataFrame, tagger: Tagger) -> np.ndarray:
    """Fit a logistic regression that predicts span presence from the top-k marginals, using a fixed-size histogram."""
    shared_tagger = share(examples.sparkSession, tagger)
    shape = (2, *[_LEVELS] * _PEAKS)

    def compute_histogram(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shape)
        for chunk in iter_row_chunks([batch]):
            words = WordFeatures(chunk["text"])
            has_span = chunk["spans"].value_lengths().to_numpy().clip(0, 1)
            bin_indices = np.rint(
                _top_marginals(shared_tagger.value.marginals(words), words)
                * (_LEVELS - 1)
            ).astype(int)
            np.add.at(counts, (has_span, *bin_indices), 1)
        return counts.ravel()

    counts = sum_batch_vectors(examples, compute_histogram, np.prod(shape))
    labels, *bin_indices = np.indices(shape).reshape(len(shape), -1)
    signed_features = np.vstack(
        [np.ones(len(labels)), np.array(bin_indices) / (_LEVELS - 1)]
    ) * (2 * labels - 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -weights @ signed_features)
        prior_deviation = weights - PRIOR_WEIGHTS
        return (
            counts @ losses + prior_deviation @ prior_deviation / 2,
            signed_features @ (counts * np.expm1(-losses)) + prior_deviation,
        )

    return minimise_lbfgs(objective, np.array(PRIOR_WEIGHTS))


def fit_toxicity(
    examples: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> ToxicityModel:
    """Fit a toxicity model on (text, spans) examples, where spans are half-open (start, end) character offsets.

    The tagger's passages are sampled by text hash, targeting `max_training_bytes` each for passages with and
    without a span. NULL spans are treated as empty, and a model trained without any spans predicts none.
    """
    spans = F.filter(
        coalesce("spans", array()), lambda span: span["start"] < span["end"]
    )
    examples = examples.select(whole_text(), spans.alias("spans"))
    tagger = _fit_on_passages(examples, max_training_bytes)
    return ToxicityModel(tagger, _fit_document_weights(examples, tagger))


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    shared_tagger, (bias, *weights) = (
        share(documents.sparkSession, model.tagger),
        model.document_weights,
    )

    def predict_chunk(texts: pa.Array) -> pa.Array:
        words = WordFeatures(texts)
        marginals = shared_tagger.value.marginals(words)
        return build_struct_array(
            score=np.exp(
                -np.logaddexp(0, -bias - weights @ _top_marginals(marginals, words))
            ),
            n_words=np.diff(words.offsets),
            expected_toxic_words=np.bincount(
                words.text_of, marginals, len(texts)
            ).astype(float),
            spans=words.spans(marginals >= 0.5),
        )

    return_type = f"struct<score:double,n_words:bigint,expected_toxic_words:double,spans:{SPANS_TYPE}>"
    return apply_in_chunks(predict_chunk, whole_text(), return_type)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `n_words`, `expected_toxic_words` and `spans` per row, in one scan with no shuffle.

    Spans are the (start, end) character offsets of runs of words with a toxicity probability of at least 0.5.
    Text that is NULL or has no words gets no spans and the score of a completely non-toxic text.
    """
    return documents.select(
        doc_id(), _predict_toxicity(documents, model).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only rows with a toxicity score below `threshold`."""
    return documents.filter(_predict_toxicity(documents, model)["score"] < threshold)
