from reelmart.plans.quality.lake_checks import profile_columns
from reelmart.sources.scratch import materialize
from tests.costs import collect_job_metrics
from tests.support import assert_same_rows


def test_profiling_avoids_skew_on_unique_and_constant_columns(spark, monkeypatch):
    monkeypatch.setattr(
        "reelmart.operators.sizing.MAX_BYTES_PER_TASK", 40_000, raising=False
    )
    columns = [
        "id AS line_no",
        "string(id) AS id",
        "' 3' AS score",
        "string(NULL) AS `note.1`",
    ]
    raw_tables = {"ratings": materialize(spark.range(40_000).selectExpr(*columns))}
    expected = [
        ("ratings", "id", 40_000, 0, 0, 40_000, 40_000, 5, "0", 1),
        ("ratings", "score", 40_000, 0, 40_000, 40_000, 1, 2, " 3", 40_000),
        ("ratings", "note.1", 40_000, 40_000, 0, 0, 0, None, None, 0),
    ]
    metrics = collect_job_metrics(
        spark, lambda: assert_same_rows(profile_columns(raw_tables), expected)
    )
    assert 0 < metrics.most_rows_shuffled_to_a_task < 4000
