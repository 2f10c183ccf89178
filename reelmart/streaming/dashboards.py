"""Streaming jobs that incrementally update listings, marts and monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    window,
)

from reelmart.functions.numbers import rounded_ratio
from reelmart.functions.ratings import TOTAL_COLUMNS, sum_columns
from reelmart.operators.frames import labelled, union_by_name
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import lookup_join
from reelmart.plans.ingest.validation import (
    accepted,
    validate_rating_fields,
    reject_unknown_movies,
    get_known_movie_ids,
)
from reelmart.plans.listings.catalog import movies_with_stats, aggregate_raw_scores
from reelmart.plans.marts import core
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize
from reelmart.streaming.job import StreamJob
from reelmart.streaming.tables import StreamTable, merge_by_sum, merge_keep_latest

TRENDING_TOP_N = 5
TRENDING_WINDOW = "24 hours"
TRENDING_STEP = "6 hours"

_TOTALS_SCHEMA = ", ".join(f"{name} BIGINT" for name in TOTAL_COLUMNS)


class LiveCatalog(StreamJob):
    """Maintains the movie catalog from a stream of lake ratings, with one state row of totals per movie id."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, lake_movies: DataFrame):
        super().__init__(spark, location)
        self._movies = lake_movies
        schema = "line_no BIGINT, id STRING, title STRING, avg_rating STRING, ratings_count BIGINT"
        self._catalog = self.table("catalog", schema, merge_keep_latest("line_no"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_raw_scores(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write every movie in the first batch, then upsert only the movies whose totals changed."""
        catalog_df = movies_with_stats(
            self._movies, materialize(batch_df, into=self.spark)
        )
        self._catalog.write(
            batch_id,
            catalog_df if batch_id == 0 else catalog_df.filter("ratings_count > 0"),
        )

    def result(self) -> DataFrame:
        return self._catalog.read()


class LiveMarts(StreamJob):
    """Rebuilds the four marts from running totals of streamed warehouse ratings, without rescanning history."""

    def __init__(
        self, spark: SparkSession, location: str, movies: DataFrame, users: DataFrame
    ):
        super().__init__(spark, location)
        self._movies, self._users = movies, users
        self._titles = self.table(
            "titles",
            f"title STRING, genre STRING, {_TOTALS_SCHEMA}",
            merge_by_sum(["title", "genre"], TOTAL_COLUMNS),
        )
        self._audiences = self.table(
            "audiences",
            f"country STRING, age_group STRING, {_TOTALS_SCHEMA}",
            merge_by_sum(["country", "age_group"], TOTAL_COLUMNS),
        )
        self._marts = self.table(
            "marts",
            "mart STRING, label STRING, genre STRING, avg_score DOUBLE, total_ratings BIGINT",
            merge=None,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = {
            self._titles: core.aggregate_by_title(self._movies, batch_df),
            self._audiences: core.aggregate_by_audience(self._users, batch_df),
        }

        def update_totals(table: StreamTable) -> DataFrame:
            table.write(batch_id, batch_totals[table])
            return materialize(table.read(before=batch_id + 1))

        title_totals_df, audience_totals_df = run_concurrently(
            self.spark, batch_totals, update_totals
        ).values()
        marts = {
            "top_movies": core.top_movies(title_totals_df),
            "avg_rating_by_country": core.avg_score_by(audience_totals_df, "country"),
            "avg_rating_by_age_group": core.avg_score_by(
                audience_totals_df, "age_group"
            ),
            "best_genre": core.best_genre(title_totals_df),
        }
        self._marts.write(
            batch_id,
            labelled("mart", {name: core.as_listing(df) for name, df in marts.items()}),
        )

    def result(self) -> DataFrame:
        return self._marts.read()


class RequestOutcomes(StreamJob):
    """Counts rating requests by event-time hour and validation outcome."""

    def __init__(self, spark: SparkSession, location: str, lake_movies: DataFrame):
        super().__init__(spark, location)
        self._movies = materialize(get_known_movie_ids(lake_movies))
        schema = (
            "hour_start TIMESTAMP, outcome STRING, requests BIGINT, anonymous BIGINT"
        )
        self._counts = self.table(
            "counts",
            schema,
            merge_by_sum(["hour_start", "outcome"], ["requests", "anonymous"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windowed_df = stream_df.filter("sent_at IS NOT NULL").withColumn(
            "hour_start", window("sent_at", "1 hour")["start"]
        )
        return validate_rating_fields(windowed_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the outcome counts, pre-aggregating before the movie lookup so hot keys do not skew the join."""
        movie_counts_df = batch_df.groupBy("hour_start", "movie_id", "reason").agg(
            count("*").alias("requests"), count_if(col("name") == "").alias("anonymous")
        )
        validated_df = reject_unknown_movies(
            movie_counts_df, self._movies, row_key="hour_start"
        )
        by_outcome = validated_df.groupBy(
            "hour_start", coalesce("reason", lit("accepted")).alias("outcome")
        )
        self._counts.write(
            batch_id, by_outcome.agg(*sum_columns("requests", "anonymous"))
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class TrendingMovies(StreamJob):
    """Ranks the most-rated movies per 24-hour sliding window. State is never evicted, so late data is counted."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, lake_movies: DataFrame):
        super().__init__(spark, location)
        self._movies = materialize(get_known_movie_ids(lake_movies))
        schema = "window_start TIMESTAMP, position INT, movie_id STRING, ratings BIGINT, avg_score DOUBLE"
        self._leaders = self.table(
            "leaders", schema, merge_keep_latest("window_start", "position")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = validate_rating_fields(stream_df).filter(accepted())
        window_stats_df = valid_df.groupBy(
            window("sent_at", TRENDING_WINDOW, TRENDING_STEP), "movie_id"
        ).agg(
            count("*").alias("ratings"),
            rounded_ratio(F.sum("score"), count("*")).alias("avg_score"),
        )
        return window_stats_df.withColumn("window_start", col("window.start")).drop(
            "window"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-rank updated windows. Counts never decrease, so only the previous top N and updated movies can qualify."""
        updates_df = materialize(batch_df, into=self.spark)
        matched_df = lookup_join(
            updates_df, self._movies, "movie_id", "left_semi", spread_by="window_start"
        )
        previous_top_df = self._leaders.read(before=batch_id).join(
            updates_df.select("window_start").distinct(), "window_start"
        )
        candidates_df = (
            union_by_name([previous_top_df, matched_df])
            .groupBy("window_start", "movie_id")
            .agg(
                F.max("ratings").alias("ratings"),
                max_by("avg_score", "ratings").alias("avg_score"),
            )
        )
        order_by = [desc("ratings"), "movie_id"]
        self._leaders.write(
            batch_id,
            top_n_per_group(candidates_df, ["window_start"], order_by, TRENDING_TOP_N),
        )

    def result(self) -> DataFrame:
        return self._leaders.read()
