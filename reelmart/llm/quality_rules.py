"""Rule-based quality filtering: compute metrics once, store rule failures in a ledger, and apply policies later.

The ledger is a narrow table with one row per document. A policy is a mask over its failure bits, so applying another
policy or measuring each rule's impact never rescans the texts. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.columns import doc_id, whole_text
from reelmart.operators.frames import with_columns_once
from reelmart.sources.files import create_writer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
UPPERCASE_WORD_PATTERN = r"\p{Lu}\p{Lu}(?!\p{L})"
REPEAT_WINDOW = 8

_BITMASK_COLUMNS = ("failure_bits", "evaluated_bits")


@dataclass(frozen=True)
class Rule:
    """A quality rule, where `fails` is a SQL predicate over the metric columns.

    A bit's meaning must never change, so assign a new bit when changing a threshold.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "too_many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "shouting", "100 * n_shouted_words > 30 * n_words"),
    Rule(6, "stuttering", "100 * n_stutters > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned rule set. Documents that fail any of its rules are rejected."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})


BASIC_POLICY = Policy("v1", RULES[:2])
CURRENT_POLICY = Policy("v2", RULES)
POLICIES = (BASIC_POLICY, CURRENT_POLICY)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` for use in `body`, so that it is evaluated once rather than once per array element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Runs in O(n log n) for n words."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(ngrams, index - 1).words == ngram.words) | (
                get(ngrams, index + 1).words == ngram.words
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts,
            lambda start, index: start - get(duplicate_starts, index - 1),
        )
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
        )

    # If all hashes are distinct, so are all n-grams, which lets most texts skip the exact comparison.
    hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(hashes) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            _let(
                _let(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's doc_id and the following counts, which are all 0 for an empty or NULL text.

    n_words: words delimited by ASCII whitespace
    word_chars: code points in those words
    n_symbols: characters matching `SYMBOL`
    n_lines: lines with at least one word
    n_dup_lines: non-blank lines that duplicate an earlier line
    n_repeat_words: words covered by an 8-gram that occurs more than once
    n_shouted_words: runs of letters that end in two uppercase letters
    n_stutters: words equal to the previous word
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed_df = with_columns_once(
        documents.select(doc_id(), whole_text()),
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_shouted_words": regexp_count(text, lit(UPPERCASE_WORD_PATTERN)),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
    }
    return parsed_df.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def with_failure_bits(
    metrics_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Record failed rules in `failure_bits` and evaluated rules in `evaluated_bits`. A NULL result counts as a pass.

    Also accepts an existing ledger to backfill new rules. Stored bits are kept, so no rule is re-evaluated for a row.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    failure_bits, evaluated_bits = (
        expr(name if name in metrics_df.columns else "0L") for name in _BITMASK_COLUMNS
    )
    new_failures = (
        when(
            (getbit(evaluated_bits, lit(rule.bit)) == 0) & expr(rule.fails),
            1 << rule.bit,
        ).otherwise(0)
        for rule in rules
    )
    merged_failure_bits = reduce(
        lambda acc, bits: acc.bitwiseOR(bits), new_failures, failure_bits
    )
    merged_evaluated_bits = evaluated_bits.bitwiseOR(
        sum(1 << rule.bit for rule in rules)
    )
    return metrics_df.withColumns(
        dict(zip(_BITMASK_COLUMNS, (merged_failure_bits, merged_evaluated_bits)))
    )


def write_ledger(
    documents: DataFrame, location: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build the ledger in a single scan without a shuffle, write it to a new directory and read it back."""
    ledger_df = with_failure_bits(compute_quality_metrics(documents), rules)
    create_writer(ledger_df).parquet(location)
    return documents.sparkSession.read.schema(ledger_df.schema).parquet(location)


def _masked_failure_bits(mask: Column) -> Column:
    """Apply `mask` to the failure bits. A rule that the ledger never evaluated raises an error instead of passing."""
    all_evaluated = col("evaluated_bits").bitwiseAND(mask) == mask
    unevaluated_error = raise_error(
        lit("the policy has a rule that this ledger has not evaluated")
    )
    return when(all_evaluated, col("failure_bits").bitwiseAND(mask)).otherwise(
        unevaluated_error
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the `kept` flag, the `policy` version, and `failed_rules` as a comma-separated list of rule names."""
    failures = _masked_failure_bits(lit(policy.mask))
    names = concat_ws(
        ",",
        *(
            when(getbit(failures, lit(rule.bit)) == 1, rule.name)
            for rule in policy.rules
        )
    )
    return ledger_df.withColumns(
        {"kept": failures == 0, "policy": lit(policy.version), "failed_rules": names}
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents kept, the documents failing the rule, and the documents and
    words recovered by removing it. The ledger is pre-aggregated by bit pattern.
    """
    patterns_df = ledger_df.groupBy("failure_bits", "evaluated_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rule_structs = (
        struct(*map(lit, (policy.version, rule.name, policy.mask, 1 << rule.bit)))
        for policy in policies
        for rule in policy.rules
    )
    exploded_df = patterns_df.select(
        "*", inline(array(*policy_rule_structs)).alias("policy", "rule", "mask", "bit")
    )
    failures = _masked_failure_bits(col("mask"))
    bit = col("bit")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return exploded_df.groupBy("policy", "rule").agg(
        sum_if("documents", failures == 0).alias("kept_documents"),
        sum_if("documents", failures.bitwiseAND(bit) != 0).alias("failed_documents"),
        sum_if("documents", failures == bit).alias("regained_documents"),
        sum_if("words", failures == bit).alias("regained_words"),
    )
