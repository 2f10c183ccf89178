from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelmart.llm.token_counts import (
    InconsistentBatchError,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from reelmart.llm.tokenizer import DEFAULT_FILE, Tokenizer
from reelmart.sources.files import Folder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, encode_text, tokenizer_file
from tests.support import assert_same_rows

ROWS = [
    (*row, ["en", "de", None][index % 3], ["web", None][index % 2])
    for index, row in enumerate(EDGE_CASE_ROWS)
]
SINGLE_DOC_SOURCE_ROWS = [(50, "the only one of its source", "fr", "books")]


def _expected_token_counts(rows, tokenizer, tokenizer_file=DEFAULT_FILE):
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        totals[source, lang, tokenizer.version] += np.array(
            [1, len(encode_text(text, tokenizer_file)), len((text or "").encode())]
        )
    return [(*key, *counts.tolist()) for key, counts in totals.items()]


@pytest.fixture
def counted(spark, tokenizer):
    return lambda rows, active_tokenizer=tokenizer: count_tokens(
        documents(spark, rows), active_tokenizer
    )


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


def test_incremental_totals_match_full_recount_after_inserts_deletes_and_updates(
    rollup, counted, tokenizer
):
    assert rollup.totals().isEmpty()
    updated_rows = [
        (doc_id, f"{text} and more", "es", source)
        for doc_id, text, _, source in ROWS[:4]
    ]
    other_tokenizer = Tokenizer(tokenizer_file("word_bpe_49k.json"))
    rollup.commit(
        "crawl/1",
        build_insert_deltas(counted(ROWS + ROWS[-2:] + SINGLE_DOC_SOURCE_ROWS)),
    )
    rollup.commit("nothing", build_insert_deltas(counted([])))
    rollup.commit(
        "clean-up",
        build_delete_deltas(counted(SINGLE_DOC_SOURCE_ROWS)).union(
            build_update_deltas(counted(ROWS[:4]), counted(updated_rows))
        ),
    )
    rollup.commit(
        "new tokenizer", build_insert_deltas(counted(updated_rows, other_tokenizer))
    )
    final_rows = updated_rows + ROWS[4:] + ROWS[-2:]
    assert_same_rows(
        rollup.totals(),
        _expected_token_counts(final_rows, tokenizer)
        + _expected_token_counts(updated_rows, other_tokenizer, "word_bpe_49k.json"),
    )
    source_totals_df = rollup.subtotals().filter(
        f"level = 'source' AND tokenizer_version = '{tokenizer.version}'"
    )
    rows_without_lang = [
        (doc_id, text, None, source) for doc_id, text, _, source in final_rows
    ]
    assert_same_rows(
        source_totals_df.drop("level"),
        _expected_token_counts(rows_without_lang, tokenizer),
    )


def test_commit_is_idempotent_per_batch_id_across_writers(
    spark, tmp_path, rollup, counted, tokenizer
):
    assert rollup.commit(
        "a", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS))
    ) and rollup.commit("b", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS)))
    assert not TokenRollup(spark, str(tmp_path)).commit(
        "a", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS))
    )
    assert rollup.batches() == ["a", "b"]
    assert_same_rows(
        rollup.totals(), _expected_token_counts(SINGLE_DOC_SOURCE_ROWS * 2, tokenizer)
    )


def test_failed_or_inconsistent_batch_leaves_state_unchanged_and_can_be_retried(
    rollup, counted, tokenizer
):
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        rollup.commit(
            "a",
            build_insert_deltas(
                counted(SINGLE_DOC_SOURCE_ROWS).withColumn(
                    "n_tokens", raise_error("disk full").cast("long")
                )
            ),
        )
    with pytest.raises(InconsistentBatchError):
        rollup.commit("a", build_delete_deltas(counted(SINGLE_DOC_SOURCE_ROWS)))
    assert rollup.batches() == [] and rollup.commit(
        "a", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS))
    )
    assert_same_rows(
        rollup.totals(), _expected_token_counts(SINGLE_DOC_SOURCE_ROWS, tokenizer)
    )


def test_retry_after_failed_publish_counts_batch_once(
    rollup, counted, tokenizer, monkeypatch
):
    deltas_df = build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS))
    rollup.commit("", deltas_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_numbered_note", Mock(side_effect=OSError))
        rollup.commit("../b", deltas_df)
    assert [
        rollup.commit(batch_id, deltas_df) for batch_id in ("", "../b", "../b", "")
    ] == [False, True, False, False]
    assert_same_rows(
        rollup.totals(), _expected_token_counts(SINGLE_DOC_SOURCE_ROWS * 2, tokenizer)
    )


def test_stream_restart_after_commit_counts_batch_once(
    spark, tmp_path, rollup, tokenizer, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    original_commit = rollup.commit

    def append_and_run_stream(rows):
        input_df = documents(spark, rows)
        input_df.write.mode("append").parquet(landing_dir)
        deltas_df = build_insert_deltas(
            count_tokens(
                spark.readStream.schema(input_df.schema).parquet(landing_dir), tokenizer
            )
        )
        rollup.follow("crawl", deltas_df).trigger(
            availableNow=True
        ).start().awaitTermination()

    def commit_then_fail(batch_id, deltas_df):
        original_commit(batch_id, deltas_df)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="power cut"
    ):
        patch.setattr(rollup, "commit", commit_then_fail)
        append_and_run_stream(ROWS)
    append_and_run_stream(SINGLE_DOC_SOURCE_ROWS)
    assert rollup.batches() == ["streams/crawl/0", "streams/crawl/1"]
    assert_same_rows(
        rollup.totals(),
        _expected_token_counts(ROWS + SINGLE_DOC_SOURCE_ROWS, tokenizer),
    )


def test_concurrent_commit_from_stale_snapshot_fails(rollup, counted, monkeypatch):
    rollup.commit("first", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS)))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(rollup, "_latest", lambda: (0, None, None))
        rollup.commit("second", build_insert_deltas(counted(SINGLE_DOC_SOURCE_ROWS)))
    assert rollup.batches() == ["first"]
