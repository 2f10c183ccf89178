import hashlib
import re
from collections import Counter
from itertools import groupby

import pytest

from reelmart.llm import queries
from reelmart.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    extract_benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    ascii_lower,
    prose,
    read_corpus_rows,
)
from tests.support import assert_same_rows, create_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Synthetic questions and answers covering overlapping, nested, short, empty, repeated and NULL-ID items.
QUESTION = "Which of the seven moons of Zéphyr rises twice in one night, and why?"
BENCHMARK_ITEMS = [
    (2, QUESTION, "moons of zéphyr"),
    (10, "rises twice in one night, and why does nobody ever see it set", None),
    (10, "ha " * 12, "?!"),
    (None, "an unnamed item", ""),
    (7, prose("item", 150), VOCABULARY[900]),
]
CONTAMINATED_DOCS = [
    (
        100,
        f"😀 Quiz: {QUESTION.replace(' ', '_ -')} Does nobody ever see it set? Moons\nof ZÉPHYR.",
    ),
    (101, "WHICH OF THE SEVEN moons of zéphyr rises twice"),
    (102, "ha " * 9 + "ho " + "ha " * 11),
    (103, prose("long", 30_000) + " an unnamed item"),
    (104, "honeymoons of zéphyr, moons of zéphyrs"),
]


def _expected_contamination(rows, benchmark_items):
    windows = {}
    for item_id, *texts in benchmark_items:
        for words in filter(
            None, (WORD_PATTERN.findall(ascii_lower(text)) for text in texts)
        ):
            for start in range(max(len(words) - 9, 1)):
                windows.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        matches, hit_positions, item_ids = (
            list(WORD_PATTERN.finditer(ascii_lower(text))),
            set(),
            set(),
        )
        words = tuple(match[0] for match in matches)
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in windows:
                    hit_positions.update(range(start, start + length))
                    item_ids |= windows[words[start : start + length]]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [
            (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
            for run in runs
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), spans


@pytest.mark.parametrize("max_bytes", [MAX_AUTOMATON_BYTES, 3000])
def test_contamination_matches_reference_with_single_or_multiple_automata(
    spark, max_bytes
):
    benchmark_df = create_df(
        spark, "item_id long, question string, answer string", BENCHMARK_ITEMS
    )
    windows = extract_benchmark_windows(benchmark_df, ["question", "answer"])
    rows = EDGE_CASE_ROWS + CONTAMINATED_DOCS + CONTAMINATED_DOCS[:1]
    input_df = documents(spark, rows)
    expected = list(_expected_contamination(rows, BENCHMARK_ITEMS))
    actual = find_contamination(input_df, windows, max_bytes).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.spans))) for row in actual], expected
    )
    (span,) = next(row.spans for row in actual if row.doc_id == 101)
    assert CONTAMINATED_DOCS[1][1][span.start : span.end] == "moons of zéphyr"
    clean_df = drop_contaminated(input_df, windows, max_bytes)
    assert clean_df.columns == input_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, result in zip(rows, expected) if not result[2]],
    )


def test_empty_benchmark_reports_no_contamination(spark):
    windows = extract_benchmark_windows(
        create_df(spark, "item_id long, text string", [])
    )
    assert_same_rows(
        find_contamination(documents(spark, CONTAMINATED_DOCS), windows),
        _expected_contamination(CONTAMINATED_DOCS, []),
    )


@pytest.mark.parametrize("corpus", ["medium", "odd_corpus"])
def test_benchmark_contamination_query_matches_reference(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = read_corpus_rows(data_dir, "documents", "doc_id", "text")
    benchmark_items = read_corpus_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids, _ in _expected_contamination(
            rows, benchmark_items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).drop("item_ids", "spans"),
        expected,
    )


def test_duplicate_texts_do_not_skew_partitions_with_multiple_automata(
    spark, as_if_large
):
    item_text = prose("item", 30)
    windows = extract_benchmark_windows(
        create_df(spark, "item_id long, text string", [(1, item_text)])
    )
    rows = [(None, item_text)] * 600 + [
        (doc_id, prose(doc_id, 20)) for doc_id in range(200)
    ]
    result_df = find_contamination(documents(spark, rows), windows, max_bytes=800)
    actual = result_df.selectExpr("n_hit", "spark_partition_id() AS task").collect()
    assert Counter(row.n_hit for row in actual) == {30: 600, 0: 200}
    assert max(Counter(row.task for row in actual).values()) < 400
