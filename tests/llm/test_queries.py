"""Contract tests shared by all corpus queries."""

import zlib

import pytest

from reelmart.llm import queries
from tests.llm.corpora import EDGE_CASE_ROWS, insulting, junk, prose, write_corpus
from tests.support import assert_same_rows, collect_rows

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    queries.toxic_spans: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.quality_rule_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.shard_layout: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.sequence_layout: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
}


@pytest.mark.parametrize(
    "query",
    [*LEADING_COLUMNS, queries.packed_token_matrices, queries.quality_rule_ablations],
)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS.get(query, '')}"
    )
    assert collect_rows(result_df) == []


@pytest.mark.parametrize(
    "query", [query for query in LEADING_COLUMNS if query != queries.sequence_layout]
)
def test_returns_one_row_per_edge_case_with_nulls_only_in_id_columns(
    spark, odd_corpus, query
):
    actual = query(spark, odd_corpus).collect()
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in EDGE_CASE_ROWS])
    for row in actual:
        null_or_nan_columns = {
            name
            for name, value in row.asDict().items()
            if value is None or value != value
        }
        assert null_or_nan_columns <= (
            {"doc_id", "component_id"} if row.doc_id is None else set()
        )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.toxic_spans, 5, 0), (queries.quality_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, folds, fold):
    docs = [
        (doc_id, [junk, insulting, prose, prose][doc_id % 4](doc_id + doc_id // 4, 50))
        for doc_id in range(200)
    ]
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id, _ in docs
    }
    labels = [(doc_id, int(doc_id % 4 > 0), int(doc_id % 4 == 1)) for doc_id, _ in docs]
    flipped_labels = [
        (doc_id, quality ^ held_out[doc_id], toxic ^ held_out[doc_id])
        for doc_id, quality, toxic in labels
    ]
    select_exprs = ["doc_id", "held_out", "round(score, 6)"]
    baseline_df, flipped_df = (
        query(spark, write_corpus(tmp_path / name, docs, label_rows, [])).selectExpr(
            *select_exprs
        )
        for name, label_rows in (("true", labels), ("false", flipped_labels))
    )
    assert_same_rows(baseline_df, flipped_df)
    assert_same_rows(baseline_df.select("doc_id", "held_out"), held_out.items())
