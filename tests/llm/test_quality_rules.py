import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
import regex
from pyspark.errors import PySparkException

from reelmart.llm import queries
from reelmart.llm.quality_rules import (
    CURRENT_POLICY,
    POLICIES,
    RULES,
    Policy,
    Rule,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    with_failure_bits,
    write_ledger,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    junk,
    prose,
    split_on_whitespace,
    read_corpus_rows,
)
from tests.support import assert_same_rows, collect_rows


def _expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(
            bool(regex.fullmatch(r"\p{Lu}{2}", run[-2:]))
            for run in regex.findall(r"\p{L}+", text or "")
        ),
        sum(a == b for a, b in pairwise(words)),
    )


def _distinct_words(count, start=100):
    return " ".join(VOCABULARY[start : start + count])


def test_quality_metrics_match_reference(spark):
    rng = Random(0)
    repetitive_rows = [
        (100 + size, " ".join(rng.choices(["a", "AB"], [6, 1], k=size)))
        for size in range(7, 70)
    ]
    rows = (
        EDGE_CASE_ROWS
        + repetitive_rows
        + [
            (300, "spam " * 100_000),
            (301, "A" * 300_000 + "b"),
            (302, "a b\n\x85\n\x85"),
        ]
    )
    assert_same_rows(
        compute_quality_metrics(documents(spark, rows)),
        [(doc_id, *_expected_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_fails_just_beyond_its_threshold(spark):
    failures_by_text = {
        _distinct_words(20): "",
        _distinct_words(19): "too_short",
        f"{_distinct_words(51)} {_distinct_words(9)}": "",
        f"{_distinct_words(50)} {_distinct_words(9)}": "repeated_passages",
        _distinct_words(20) + "#*$%": "",
        _distinct_words(20) + "#*$%&": "too_many_symbols",
        _distinct_words(30) + "\nsame line" * 3: "",
        _distinct_words(30) + "\nsame line" * 4: "duplicate_lines",
        " ".join("abcdefghijklmnopqrst"): "odd_word_length",
        f"{_distinct_words(6).upper()} {_distinct_words(14, 200)}": "",
        f"{_distinct_words(7).upper()} {_distinct_words(13, 200)}": "shouting",
        _distinct_words(14) + " um" * 6: "",
        _distinct_words(13) + " um" * 7: "stuttering",
        None: "too_short",
    }
    result_df = apply_policy(
        with_failure_bits(
            compute_quality_metrics(documents(spark, enumerate(failures_by_text)))
        )
    )
    expected = [
        (doc_id, failures, not failures)
        for doc_id, failures in enumerate(failures_by_text.values())
    ]
    assert_same_rows(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_ablations_match_applying_policy_without_each_rule(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (seed, junk(seed, seed * 3) if seed % 3 else prose(seed, seed * 2))
        for seed in range(40)
    ]
    ledger_df = write_ledger(documents(spark, rows), str(tmp_path / "ledger"))
    results = [
        (set(row.failed_rules.split(",")), row.n_words)
        for row in apply_policy(ledger_df).collect()
    ]
    expected = []
    for policy in POLICIES:
        rule_names = {rule.name for rule in policy.rules}
        baseline_word_counts = [
            n_words for failures, n_words in results if not failures & rule_names
        ]
        for rule_name in rule_names:
            ablated_word_counts = [
                n_words
                for failures, n_words in results
                if not failures & (rule_names - {rule_name})
            ]
            failure_count = sum(rule_name in failures for failures, _ in results)
            recovered = len(ablated_word_counts) - len(baseline_word_counts), sum(
                ablated_word_counts
            ) - sum(baseline_word_counts)
            expected.append(
                (
                    policy.version,
                    rule_name,
                    len(baseline_word_counts),
                    failure_count,
                    *recovered,
                )
            )
    assert_same_rows(compute_rule_ablations(ledger_df), expected)


def test_new_rule_requires_backfill_but_not_source_text(spark, tmp_path):
    ledger_df = write_ledger(
        documents(spark, [(1, prose(1, 30)), (2, prose(2, 80))]),
        str(tmp_path / "ledger"),
    )
    strict_policy = Policy(
        "v3", (*RULES, Rule(40, "under_fifty_words", "n_words < 50"))
    )
    with pytest.raises(PySparkException, match="has not evaluated"):
        apply_policy(ledger_df, strict_policy).collect()
    backfilled_df = with_failure_bits(ledger_df, strict_policy.rules)
    assert_same_rows(
        apply_policy(backfilled_df, strict_policy).select("doc_id", "kept"),
        [(1, False), (2, True)],
    )
    assert ("v3", "under_fifty_words", 1, 1, 1, 30) in collect_rows(
        compute_rule_ablations(backfilled_df, [CURRENT_POLICY, strict_policy])
    )


def test_adding_rule_preserves_stored_bits_without_reevaluation(spark, tmp_path):
    ledger_df = write_ledger(
        documents(spark, [(1, None), (2, prose(2, 30)), (3, prose(3, 80))]),
        str(tmp_path / "ledger"),
    )
    new_rule = Rule(62, "under_fifty_words", "n_words < 50")
    backfilled_df = with_failure_bits(
        ledger_df, [new_rule, Rule(0, "too_short", "true")]
    )
    result_df = apply_policy(backfilled_df, Policy("v3", (*RULES, new_rule))).select(
        "doc_id", "failed_rules"
    )
    assert_same_rows(
        result_df,
        [(1, "too_short,under_fifty_words"), (2, "under_fifty_words"), (3, "")],
    )


def test_null_rule_result_passes_without_masking_other_failures(spark):
    policy = Policy(
        "v3", (RULES[0], Rule(9, "long_words", "try_divide(word_chars, n_words) > 9"))
    )
    ledger_df = with_failure_bits(
        compute_quality_metrics(documents(spark, [(1, ""), (2, "x" * 10)])),
        policy.rules,
    )
    result_df = apply_policy(ledger_df, policy).select("doc_id", "kept", "failed_rules")
    assert_same_rows(
        result_df, [(1, False, "too_short"), (2, False, "too_short,long_words")]
    )


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark, odd_corpus):
    ledger_df = with_failure_bits(
        compute_quality_metrics(spark.read.parquet(f"{odd_corpus}/documents.parquet"))
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        ledger_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_quality_rule_verdicts_match_reference_and_labels(spark, medium):
    verdicts = queries.quality_rule_verdicts(spark, medium).collect()
    metrics = [
        (doc_id, *_expected_metrics(text)[:5])
        for doc_id, text in read_corpus_rows(medium, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    assert_same_rows([row[:7] for row in verdicts], expected)
    quality_by_doc = dict(read_corpus_rows(medium, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == quality_by_doc[row.doc_id]
        for row in verdicts
        if row.doc_id in quality_by_doc and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches) and not any(
        row.kept and row.base_failed for row in verdicts
    )
