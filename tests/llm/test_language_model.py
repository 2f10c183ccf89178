import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import language_model, queries
from reelmart.llm.hmm import HiddenMarkovModel, baum_welch, decode_symbols
from reelmart.llm.language_model import fit_language_model, score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    prose,
    split_on_whitespace,
    read_corpus_rows,
)
from tests.support import assert_same_rows, create_df, collect_rows


def _tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


def _reference_unigram_score(text, counts):
    total = counts.total() + 0.1 * (len(counts) + 1)
    tokens = _tokenize(text)
    n_known = sum(token in counts for token in tokens)
    return (
        len(tokens),
        n_known,
        math.fsum(math.log10((counts[token] + 0.1) / total) for token in tokens),
    )


def _encode_symbols(model, words):
    words = pa.array(words, pa.string())
    return decode_symbols(
        model.alphabet.encode(
            words, model.alphabet.places(words), np.array([0, len(words)])
        )
    )[0]


def _reference_log_prob(text, model, counts):
    state_probs = np.eye(len(model.states.transitions))[0]
    log_probs = []
    for token, symbol in zip(
        _tokenize(text), _encode_symbols(model, _tokenize(text)[:-1]), strict=True
    ):
        state_probs = (
            state_probs @ model.states.transitions * model.states.emissions[:, symbol]
        )
        log_probs.append(
            math.log10(
                state_probs.sum()
                * (counts[token] + 0.1)
                / model.alphabet.masses[symbol]
            )
        )
        state_probs /= state_probs.sum()
    return math.fsum(log_probs)


@pytest.mark.parametrize("common_words", [30, language_model.COMMON_WORDS])
def test_scores_match_reference_with_broadcast_or_joined_counts(
    spark, as_if_large, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common_words)
    model = fit_language_model(
        documents(spark, EDGE_CASE_ROWS), states=3, first_pass_steps=2
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in _tokenize(text))
    rows = [*EDGE_CASE_ROWS, (50, "never seen " + prose(50, 99))]
    expected = [
        (
            doc_id,
            *_reference_unigram_score(text, counts),
            _reference_log_prob(text, model, counts),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(score_documents(documents(spark, rows), model), expected)

    words = [word for word in counts if word]
    smoothed_counts = [counts[word] + 0.1 for word in [*words, None]]
    known_mass = np.bincount(
        _encode_symbols(model, words), smoothed_counts, len(model.alphabet.masses)
    )
    oov_mass = (
        np.isin(range(len(known_mass)), range(1, language_model.SPELLING_CLASSES + 1))
        * 0.1
    )
    assert np.allclose(known_mass + oov_mass, model.alphabet.masses)


def test_distributed_training_matches_local_training(spark):
    rng = np.random.default_rng(0)
    frequencies = np.full(6, 1 / 6)
    sequences = [
        np.append(rng.integers(1, 3, size) + 3 * (size % 2), 0).astype("<u2").tobytes()
        for size in range(90)
    ]
    symbols_df = create_df(
        spark, "symbols binary", [(sequence,) for sequence in sequences]
    ).repartition(7)
    local_model = HiddenMarkovModel.initial(2, frequencies, 0)
    log_likelihoods = []
    for _ in range(4):
        local_model = HiddenMarkovModel.from_counts(
            *np.hsplit(local_model.expected_counts(pa.array(sequences)), [3]),
            frequencies,
        )
        log_likelihoods.append(local_model.log_likelihoods(pa.array(sequences)).sum())
    spark_model = baum_welch(
        symbols_df, frequencies, states=2, first_pass_steps=0, full_passes=4
    )
    assert np.allclose(
        spark_model.transitions, local_model.transitions
    ) and np.allclose(spark_model.emissions, local_model.emissions)
    assert log_likelihoods == sorted(log_likelihoods)


def test_word_order_affects_hmm_score_but_not_unigram_score(spark):
    rng = Random(0)

    def generate_words(language, num_words):
        return [f"{language}{rng.randrange(20)}" for _ in range(num_words)]

    model = fit_language_model(
        documents(
            spark,
            [
                (doc_id, " ".join(generate_words("ab"[doc_id % 2], 80)))
                for doc_id in range(200)
            ],
        )
    )
    words = generate_words("a", 40) + generate_words("b", 40)
    scored_df = score_documents(
        documents(spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, 80)))]),
        model,
    )
    ordered, shuffled = sorted(scored_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score + 10 and shuffled.score < shuffled.base_score
    )


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    model = fit_language_model(documents(spark, []), first_pass_steps=1)
    ((*leading_values, score),) = collect_rows(
        score_documents(documents(spark, [(1, "a b")]), model)
    )
    assert leading_values == [1, 3, 0, pytest.approx(0)] and -20 < score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    docs = read_corpus_rows(medium, "documents", "doc_id", "text")
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, text)
        for doc_id, text in docs
    ]
    counts = Counter(
        token for _, held_out, text in rows if not held_out for token in _tokenize(text)
    )
    scored_rows = queries.language_model_scores(spark, medium).collect()
    actual = [
        (
            row.doc_id,
            row.held_out,
            row.train_tokens,
            row.n_tokens,
            row.n_known,
            row.base_score,
        )
        for row in scored_rows
    ]
    expected = [
        (doc_id, held_out, counts.total(), *_reference_unigram_score(text, counts))
        for doc_id, held_out, text in rows
    ]
    assert_same_rows(actual, expected)
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )
