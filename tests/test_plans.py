"""Test the query plan and intermediate storage properties that jobs rely on at scale."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelmart.operators.bipartite import MOVIE, USER, RatingGraph
from reelmart.operators.star import get_user_movie_pairs
from reelmart.plans.etl.cleaning import clean_ratings
from reelmart.plans.marts import breakdowns, queries
from reelmart.session import run_concurrently, overridden, create_isolated_session
from reelmart.sources import scratch
from reelmart.sources.dataset import (
    read_table,
    read_warehouse_tables,
    create_working_warehouse,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_top_movies_prunes_rating_columns_and_aggregates_before_join(
    spark, small, plan_of
):
    plan = plan_of(queries.top_movies(spark, small))
    assert "TakeOrderedAndProject" in plan and "Python" not in plan
    assert "ReadSchema: struct<movie_id:bigint,score:int>" in plan
    assert plan.index("Join") < plan.index("HashAggregate(keys=[movie_id")


def test_cleaning_shuffles_once_and_parses_each_column_once(spark, small, plan_of):
    plan = plan_of(clean_ratings(read_table(spark, small, "lake_ratings")))
    assert plan.count("Exchange") == 1
    assert plan.count("repeat(") == 4
    assert "comment" not in plan and "Python" not in plan


def test_top_movies_per_genre_applies_group_limit_before_shuffle(spark, small, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(queries.top_movies_per_genre(spark, small)),
    )


def test_dimensions_are_broadcast_only_within_the_threshold(spark, small, plan_of):
    assert (
        plan_of(breakdowns.ratings_wide(**read_warehouse_tables(spark, small))).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan_of(
            breakdowns.ratings_wide(**read_warehouse_tables(spark, small))
        )


def test_graph_propagation_does_not_shuffle_edges(
    spark, as_if_large, small, monkeypatch
):
    monkeypatch.setattr("reelmart.operators.sizing.MIN_BYTES_PER_TASK", 1)
    with RatingGraph(
        get_user_movie_pairs(read_table(spark, small, "dw_ratings"))
    ) as graph:
        for side in (USER, MOVIE):
            values = create_isolated_session(spark).range(9).toDF(side)
            plan = (
                graph.carrying(values, side)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_graph_iteration_and_warehouse_sql_do_not_modify_caller_session(spark, small):
    initial_state = (spark.conf.getAll, spark.catalog.currentDatabase())
    snapshots = []

    def count_edges(edges):
        snapshots.append((spark.conf.getAll, spark.catalog.currentDatabase()))
        return edges.count()

    with RatingGraph(
        get_user_movie_pairs(read_table(spark, small, "dw_ratings"))
    ) as graph:
        results = graph.alternate(
            spark.range(9).toDF(USER), USER, count_edges, count_edges, 1
        )
    create_working_warehouse(spark, small, "users").sql(
        "SET spark.sql.caseSensitive = true"
    )
    assert [*snapshots, (spark.conf.getAll, spark.catalog.currentDatabase())] == [
        initial_state
    ] * 3
    assert all(result.sparkSession is spark for result in results)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_range(size: int) -> Path:
        return Path(
            urlparse(scratch.materialize(spark.range(size)).inputFiles()[0]).path
        )

    unscoped_file = materialize_range(1)
    with scratch.scratch_scope(spark):
        scoped_files = [
            materialize_range(1),
            *run_concurrently(spark, [1, 2], materialize_range).values(),
        ]
        assert all(
            file.is_relative_to(urlparse(scratch.get_checkpoint_dir(spark)).path)
            for file in scoped_files
        )
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(spark)
