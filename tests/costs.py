"""Helpers for collecting Spark task metrics and generating synthetic ratings for performance tests."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import WAREHOUSE_SCHEMAS
from reelmart.sources.scratch import materialize
from tests.support import create_df, write_dataset


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_rows_shuffled_to_a_task: int = 0
    written_bytes: int = 0
    read_rows: int = 0


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            job_metrics.shuffled_bytes += (
                task_metrics.shuffleWriteMetrics().bytesWritten()
            )
            job_metrics.shuffled_rows += (
                task_metrics.shuffleWriteMetrics().recordsWritten()
            )
            job_metrics.written_bytes += task_metrics.outputMetrics().bytesWritten()
            job_metrics.read_rows += task_metrics.inputMetrics().recordsRead()
            shuffle_read_rows = task_metrics.shuffleReadMetrics().recordsRead()
            job_metrics.most_rows_shuffled_to_a_task = max(
                job_metrics.most_rows_shuffled_to_a_task, shuffle_read_rows
            )
    return job_metrics


def generate_random_ratings(
    spark: SparkSession, users: int, each: int, movies: int
) -> DataFrame:
    """Generate random ratings in which every user rates `each` distinct movies."""
    rng = Random(0)
    pairs = [
        (user_id, movie_id)
        for user_id in range(users)
        for movie_id in rng.sample(range(movies), each)
    ]
    ratings = [
        (rating_id, *pair, rng.randint(1, 5)) for rating_id, pair in enumerate(pairs)
    ]
    return materialize(create_df(spark, WAREHOUSE_SCHEMAS["ratings"], ratings))


def write_random_lake(output_dir: Path, num_ratings: int) -> str:
    """Write a dataset whose lake has `num_ratings` valid ratings, followed by one from user 50 with duplicate ID 0."""
    rng = Random(0)
    rows = [
        (rating_id, rng.randrange(50), rng.randrange(50), rng.randint(1, 5))
        for rating_id in range(num_ratings)
    ]
    return write_dataset(
        output_dir,
        lake_movies=[
            (movie_id + 2, str(movie_id), f"Film {movie_id}", "Drama", "2000")
            for movie_id in range(50)
        ],
        lake_users=[
            (user_id + 2, str(user_id), f"User {user_id}", "30", "Peru")
            for user_id in range(50)
        ],
        lake_ratings=[
            (line_number, *map(str, row))
            for line_number, row in enumerate([*rows, (0, 50, 1, 4)], start=2)
        ],
    )
