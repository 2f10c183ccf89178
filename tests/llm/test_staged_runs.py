from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelmart.llm.staged_runs import RunMismatchError, StagedRun
from reelmart.sources.scratch import materialize
from tests.llm.corpora import write_corpus
from tests.support import assert_same_rows, collect_rows

TEXTS = [(1, "one"), (2, None), (3, "three"), (4, "four")]


def _drop_null_text(spark, docs, data_dir):
    return materialize(docs).filter("text IS NOT NULL")


def _keep_short_docs(spark, docs, data_dir):
    return docs.filter("length(text) < 5")


def _failing_stage(spark, docs, data_dir):
    return docs.withColumn("text", raise_error("disk full").cast("string"))


@pytest.fixture
def corpus(tmp_path):
    return write_corpus(tmp_path / "corpus", TEXTS, [(1, 1, 0)], [])


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    first_stage = Mock(side_effect=_drop_null_text)
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        StagedRun(spark, str(tmp_path / "run")).apply(
            [("texts", first_stage), ("short", _failing_stage)], corpus
        )
    resumed_run = StagedRun(spark, str(tmp_path / "run"))
    for second_stage in (_keep_short_docs, _failing_stage):
        result_df = resumed_run.apply(
            [("texts", first_stage), ("short", second_stage)], corpus
        )
        assert_same_rows(result_df.select("doc_id", "text"), [(1, "one"), (4, "four")])
    assert first_stage.call_count == 1
    assert collect_rows(resumed_run.report().drop("location")) == [
        ("texts", 4, 3),
        ("short", 3, 2),
    ]


def test_resume_rejects_changed_stages_or_input_files(spark, corpus, tmp_path):
    staged_run = StagedRun(spark, str(tmp_path / "run"))
    staged_run.apply([("texts", _drop_null_text)], corpus)
    with pytest.raises(RunMismatchError):
        staged_run.apply(
            [("short", _keep_short_docs), ("texts", _drop_null_text)], corpus
        )
    write_corpus(tmp_path / "corpus", TEXTS, [(1, 0, 0)], [])
    with pytest.raises(RunMismatchError):
        staged_run.apply([("texts", _drop_null_text)], corpus)


def test_preserves_input_column_that_shadows_file_metadata(spark, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.sql(
            "SELECT 1 AS doc_id, 'a' AS text, 'extra' AS _metadata"
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    result_df = StagedRun(spark, str(tmp_path / "run")).apply(
        [("short", _keep_short_docs)], str(tmp_path)
    )
    assert collect_rows(result_df) == [(1, "a", "extra")]
