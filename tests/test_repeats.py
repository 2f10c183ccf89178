from itertools import groupby

import pytest

from reelmart.plans.quality.repeats import repeat_ratings
from reelmart.schemas import WAREHOUSE_SCHEMAS
from reelmart.session import overridden
from reelmart.sources.scratch import materialize
from tests.costs import collect_job_metrics
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize(
    "scores",
    [
        [2, 2, 4, 2],
        [5] * 90,
        [1, *[5] * 88, 1],
        [*[1] * 30, *[2] * 30, *[1] * 30],
        [*[1] * 30, *[2] * 59, 3],
    ],
    ids=[
        "short",
        "one run",
        "run through all stretches",
        "a run for each stretch",
        "run from a stretch's start",
    ],
)
def test_hot_key_score_runs_are_merged_across_ranges(spark, as_if_large, scores):
    ratings = create_df(
        spark,
        WAREHOUSE_SCHEMAS["ratings"],
        [(rating_id, 1, 1, score) for rating_id, score in enumerate(scores)],
    )
    run_lengths = [len(list(run)) for _, run in groupby(scores)]
    assert_same_rows(
        repeat_ratings(ratings),
        [
            (
                1,
                1,
                len(scores),
                scores[0],
                scores[-1],
                len(run_lengths) - 1,
                max(run_lengths),
            )
        ],
    )


def test_task_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(
        "reelmart.operators.sizing.MAX_BYTES_PER_TASK", 20_000, raising=False
    )
    ratings = materialize(
        spark.range(40_000).selectExpr(
            "id", "id DIV 2 AS user_id", "1L AS movie_id", "3 AS score"
        )
    )
    expected = [(user, 1, 2, 3, 3, 0, 2) for user in range(20_000)]
    metrics = collect_job_metrics(
        spark, lambda: assert_same_rows(repeat_ratings(ratings), expected)
    )
    assert 0 < metrics.most_rows_shuffled_to_a_task < 4000


def test_hot_key_exceeding_task_size_limit_is_split(spark, monkeypatch):
    monkeypatch.setattr("reelmart.operators.sizing.MAX_BYTES_PER_TASK", 8000)
    monkeypatch.setattr("reelmart.operators.joins.SAMPLED_SHARE", 1.0)
    columns = [
        "id",
        "IF(id < 4500, -1, id % 100) AS user_id",
        "1L AS movie_id",
        "3 AS score",
    ]
    ratings = materialize(spark.range(40_000, numPartitions=1).selectExpr(*columns))
    expected = [
        (-1, 1, 4500, 3, 3, 0, 4500),
        *((user, 1, 355, 3, 3, 0, 355) for user in range(100)),
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        metrics = collect_job_metrics(
            spark, lambda: assert_same_rows(repeat_ratings(ratings), expected)
        )
    assert 0 < metrics.most_rows_shuffled_to_a_task < 4000
