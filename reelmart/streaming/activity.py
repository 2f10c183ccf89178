"""Event-time streaming jobs for request activity: sessions, duplicate submissions and sign-up activation.

Events can arrive arbitrarily late and must still be processed. Spark's session windows and stream-stream joins
would need the full history in the state store, with each name handled by a single task. These jobs store the
history in a table instead, and recompute only the names and time ranges affected by each micro-batch.
Event time is stored as microseconds in the `at` column, which allows data skipping with Parquet statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    nullif,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from reelmart.functions.numbers import floor_div
from reelmart.functions.text import trim
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import (
    with_global_position,
    with_previous_row,
    with_running_sum,
)
from reelmart.sources.scratch import materialize
from reelmart.streaming.job import StreamJob
from reelmart.streaming.tables import StreamTable, merge_keep_latest

_MICROS_PER_SECOND = 1_000_000
SESSION_GAP = 30 * 60 * _MICROS_PER_SECOND
RESUBMISSION_GAP = 10 * _MICROS_PER_SECOND
ACTIVATION_PERIOD = 60 * 60 * _MICROS_PER_SECOND


def _select_timestamped_events(
    requests: DataFrame, *columns: Column | str
) -> DataFrame:
    return requests.filter("sent_at IS NOT NULL").select(
        "seq", unix_micros("sent_at").alias("at"), *columns
    )


def _select_named_events(
    requests: DataFrame, name_column: str, *columns: Column
) -> DataFrame:
    return _select_timestamped_events(
        requests, trim(name_column).alias("name"), *columns
    ).filter("name != ''")


def _record_and_add_history(
    new_events: DataFrame,
    history: StreamTable,
    batch_id: int,
    key: str,
    margin_micros: int,
) -> DataFrame:
    """Write new events to the history and return them along with nearby stored events for the same keys.

    Stored events are included if they fall within `margin_micros` of the time range of their key's new events.
    Each row has an `is_new` flag and `last_new`, the time of its key's latest new event.
    """
    new_events = materialize(new_events, into=history.spark)
    history.write(batch_id, new_events)
    lower_bound, upper_bound = new_events.agg(
        F.min("at") - margin_micros, F.max("at") + margin_micros
    ).first()
    stored_events = history.read(
        before=batch_id, where=col("at").between(lower_bound, upper_bound)
    )
    time_ranges = new_events.groupBy(key).agg(
        F.min("at").alias("first_new"), F.max("at").alias("last_new")
    )
    events = union_by_name(
        [
            stored_events.withColumn("is_new", lit(False)),
            new_events.withColumn("is_new", lit(True)),
        ]
    )
    joined_df = lookup_join(events, time_ranges, key, spread_by="seq")
    return joined_df.filter(
        col("at").between(
            col("first_new") - margin_micros, col("last_new") + margin_micros
        )
    ).drop("first_new")


class Resubmissions(StreamJob):
    """Flags rating requests sent within ten seconds of an identical earlier request."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._history = self.table("requests", "seq BIGINT, at BIGINT, content STRING")
        schema = "seq BIGINT, previous_seq BIGINT, gap_micros BIGINT"
        self._flagged = self.table("flagged", schema, merge_keep_latest("seq"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        content = to_json(array("user_name", "movie_id", "score")).alias("content")
        return _select_timestamped_events(stream.filter("user_name != ''"), content)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert duplicate flags. A late event can give a request a closer predecessor but never clears its flag."""
        events = _record_and_add_history(
            batch_df, self._history, batch_id, "content", RESUBMISSION_GAP
        )
        lagged_df = with_previous_row(
            with_global_position(events, "content", "at", "seq"),
            "content",
            "at",
            "seq",
            "is_new",
        )
        new_pairs = lagged_df.filter(
            "previous.content = content AND (is_new OR previous.is_new)"
        )
        gaps = new_pairs.selectExpr(
            "seq", "previous.seq AS previous_seq", "at - previous.at AS gap_micros"
        )
        self._flagged.write(
            batch_id, gaps.filter(col("gap_micros") <= RESUBMISSION_GAP)
        )

    def result(self) -> DataFrame:
        return self._flagged.read()


class SignupActivation(StreamJob):
    """Counts rating requests made under the same name in the hour after each sign-up. Consumes both streams."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._history = self.table(
            "requests", "seq BIGINT, at BIGINT, name STRING, is_signup BOOLEAN"
        )
        schema = "signup_seq BIGINT, ratings BIGINT, first_rating_seq BIGINT"
        self._signups = self.table("signups", schema, merge_keep_latest("signup_seq"))

    def prepare(self, signups: DataFrame, ratings: DataFrame) -> DataFrame:
        return union_by_name(
            [
                _select_named_events(signups, "name", lit(True).alias("is_signup")),
                _select_named_events(
                    ratings, "user_name", lit(False).alias("is_signup")
                ),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the rating count and first rating of each affected sign-up.

        Joining sign-ups to ratings would be quadratic for a hot key, so this uses a running count of ratings.
        A sign-up's total is the difference in that count between the start and end of its activation window,
        and its first rating is the next one counted after the window starts.
        """
        events = _record_and_add_history(
            batch_df, self._history, batch_id, "name", ACTIVATION_PERIOD
        )
        start_step, rating_step, end_step = 0, 1, 2
        steps = when(col("is_signup"), lit([start_step, end_step])).otherwise(
            lit([rating_step])
        )
        affected_events = events.filter("NOT is_signup OR at <= last_new")
        timeline = affected_events.select(
            "name", "at", "seq", explode(steps).alias("step")
        )
        timeline = timeline.withColumn(
            "at",
            col("at") + when(col("step") == end_step, ACTIVATION_PERIOD).otherwise(0),
        )
        is_rating = col("step") == rating_step
        running_counts = with_running_sum(
            with_global_position(timeline, "name", "at", "step", "seq"),
            "seen",
            is_rating.cast("long"),
        )
        signup_windows = running_counts.filter(~is_rating).groupBy(
            col("seq").alias("signup_seq")
        )
        signup_windows = signup_windows.agg(
            (F.max("seen") - F.min("seen")).alias("ratings"),
            (F.min("seen") + 1).alias("seen"),
        )
        joined_df = lookup_join(
            signup_windows,
            running_counts.filter(is_rating).select("seen", "seq"),
            "seen",
            "left",
            spread_by="signup_seq",
        )
        first_rating = when(col("ratings") > 0, col("seq"))
        self._signups.write(
            batch_id, joined_df.withColumn("first_rating_seq", first_rating)
        )

    def result(self) -> DataFrame:
        return self._signups.read()


def _sessionize(partial_aggs: DataFrame) -> DataFrame:
    """Merge each name's 30-minute slots into sessions.

    Requests in the same slot always share a session, so only slots need sorting: at most 48 per name
    per day, regardless of request volume.
    """
    slots = partial_aggs.groupBy("name", "slot").agg(
        F.min("at").alias("at"), F.max("until").alias("until")
    )
    slot_window = Window.partitionBy("name").orderBy("slot")
    continues_session = coalesce(
        col("at") - lag("until").over(slot_window) <= SESSION_GAP, lit(False)
    )
    slots = slots.withColumn("opened", when(~continues_session, col("at")))
    session_starts = slots.select(
        "name", "slot", F.max("opened").over(slot_window).alias("start")
    )
    return (
        lookup_join(
            partial_aggs, session_starts, ["name", "slot"], spread_by="movie_id"
        )
        .groupBy("name", col("start").alias("at"))
        .agg(
            F.max("until").alias("until"),
            F.sum("requests").alias("requests"),
            count_distinct("movie_id").alias("movies"),
        )
    )


class RatingSessions(StreamJob):
    """Groups each name's rating requests into sessions that end after 30 minutes of inactivity.

    The `spells` table holds partial aggregates per name, movie and 30-minute slot. When a late event merges a
    stored session into an earlier one, the superseded session is overwritten with a tombstone (zero requests).
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        base_schema = "name STRING, at BIGINT, until BIGINT, requests BIGINT"
        self._spells = self.table(
            "spells", f"{base_schema}, slot BIGINT, movie_id STRING"
        )
        self._sessions = self.table(
            "sessions", f"{base_schema}, movies BIGINT", merge_keep_latest("name", "at")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = _select_named_events(
            stream, "user_name", nullif("movie_id", lit("")).alias("movie_id")
        )
        return requests.withColumn("slot", floor_div(col("at"), lit(SESSION_GAP)))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_metrics = [
            F.min("at").alias("at"),
            F.max("at").alias("until"),
            count("*").alias("requests"),
        ]
        batch_aggs = materialize(
            batch_df.groupBy("name", "slot", "movie_id").agg(*slot_metrics),
            into=self.spark,
        )
        self._spells.write(batch_id, batch_aggs)
        reopened_sessions = materialize(
            self._since(self._sessions, batch_id, batch_aggs, SESSION_GAP).filter(
                "requests > 0"
            )
        )
        partial_aggs = materialize(
            union_by_name(
                [self._since(self._spells, batch_id, reopened_sessions, 0), batch_aggs]
            )
        )
        tombstones = reopened_sessions.withColumns(
            {"requests": lit(0), "movies": lit(0)}
        )
        session_metrics = (
            F.max(column).alias(column) for column in ("until", "requests", "movies")
        )
        self._sessions.write(
            batch_id,
            union_by_name([_sessionize(partial_aggs), tombstones])
            .groupBy("name", "at")
            .agg(*session_metrics),
        )

    @staticmethod
    def _since(
        table: StreamTable, batch_id: int, intervals: DataFrame, lookback_micros: int
    ) -> DataFrame:
        """Return stored rows that end no more than `lookback_micros` before their name's earliest interval starts."""
        cutoff = F.min("at") - lookback_micros
        stored_df = table.read(
            before=batch_id, where=col("until") >= intervals.agg(cutoff).first()[0]
        )
        joined_df = lookup_join(
            stored_df,
            intervals.groupBy("name").agg(cutoff.alias("earliest")),
            "name",
            spread_by="at",
        )
        return joined_df.filter("until >= earliest").drop("earliest")

    def result(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter("requests > 0")
            .select(
                col("name").alias("user_name"),
                timestamp_micros("at").alias("session_start"),
                timestamp_micros("until").alias("session_end"),
                "requests",
                "movies",
            )
        )
