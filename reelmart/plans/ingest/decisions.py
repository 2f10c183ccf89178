"""ID assignment and user name resolution. This module does not write to the lake.

Results have one row per request, with its rejection `reason`. Accepted rows also hold the values to append
and a `position` that orders them. Results are materialized so that later appends to the lake do not change them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from reelmart.functions.text import or_empty, trim
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join, prefilter_by_keys
from reelmart.operators.ordering import (
    with_global_position,
    with_running_max,
    with_running_sum,
)
from reelmart.plans.ingest.validation import (
    ID_EXISTS,
    accepted,
    validate_movie_requests,
    validate_rating_requests,
    validate_user_requests,
    get_known_movie_ids,
)
from reelmart.sources.scratch import materialize

ANONYMOUS_USER_ID = "0"


def assign_ids(validated_df: DataFrame, top_id: int) -> DataFrame:
    """Assign consecutive ids after `top_id` to accepted requests, in `seq` order."""
    return with_global_position(validated_df, ~accepted(), "seq").withColumn(
        "id", col("position") + top_id
    )


def assign_rating_ids(
    materialized_df: DataFrame, names: DataFrame, top_id: int
) -> DataFrame:
    """Assign `user_id` and `id` to accepted ratings. Rejected ratings skip the join and the sort."""
    assigned_df = assign_ids(
        with_user_ids(
            materialized_df.filter(accepted()), names.select("name", "user_id")
        ),
        top_id,
    )
    return union_by_name([assigned_df, materialized_df.filter(~accepted())])


def resolve_movie_requests(requests: DataFrame, top_id: int) -> DataFrame:
    return assign_ids(
        validate_movie_requests(
            requests.select("seq", "title", "genre", or_empty("year").alias("year"))
        ),
        top_id,
    )


def allocate_user_ids(new_users: DataFrame, top_id: int, *order_by: str) -> DataFrame:
    """Assign each row its `supplied` id, which must be unique, or else the maximum id so far plus 1.

    Let a be the running count of auto-generated ids. The maximum id so far is then a plus the running
    maximum of `top_id` and (supplied - a), so two running aggregates replace a row-by-row loop.
    A supplied id that collides with an auto-generated one must have arrived after it, and is rejected.
    """
    supplied_id = col("supplied")
    auto_id_count = col("automatic")
    running_count_df = with_running_sum(
        with_global_position(new_users, *order_by),
        "automatic",
        supplied_id.isNull().cast("long"),
    )
    running_max_df = with_running_max(
        running_count_df, "base", supplied_id - auto_id_count, top_id
    )
    assigned_df = running_max_df.withColumn(
        "id", coalesce(supplied_id, col("base") + auto_id_count)
    )
    has_id_conflict = supplied_id.isNotNull() & (
        count("*").over(Window.partitionBy("id")) > 1
    )
    resolved_df = assigned_df.select(*new_users.columns, "position", "id")
    return materialize(
        resolved_df.withColumn("reason", when(has_id_conflict, ID_EXISTS))
    )


def resolve_user_requests(
    requests: DataFrame, lake_users: DataFrame, top_id: int
) -> DataFrame:
    validated_df = materialize(validate_user_requests(requests, lake_users))
    return union_by_name(
        [
            allocate_user_ids(validated_df.filter(accepted()), top_id, "seq"),
            validated_df.filter(~accepted()),
        ]
    )


def lookup_user_by_name(requests: DataFrame, lake_users: DataFrame) -> DataFrame:
    """Return each distinct `name` with the `seq` of its first request and its `known_id` in the lake.

    If several users share a name, the first in the lake is used. Requests are deduplicated by name
    before the join to avoid skew from very active users.
    """
    names = requests.filter("name != ''").groupBy("name").agg(F.min("seq").alias("seq"))
    candidate_users = prefilter_by_keys(
        lake_users.withColumn("name", trim("name")), names, "name"
    )
    known_ids = candidate_users.groupBy("name").agg(
        min_by(trim("id"), "line_no").alias("known_id")
    )
    return names.join(known_ids, "name", "left")


def resolve_user_names(
    requests: DataFrame, lake_users: DataFrame, top_id: int
) -> DataFrame:
    """Resolve each name to a string `user_id`. Names without a `known_id` are accepted as new users."""
    names = lookup_user_by_name(requests, lake_users)
    resolved_df = assign_ids(
        names.withColumn("reason", when(col("known_id").isNotNull(), "known")), top_id
    )
    return resolved_df.withColumn(
        "user_id", coalesce("known_id", col("id").cast("string"))
    )


def with_user_ids(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Join on name to add `user_id` and the other columns of `names`. Unnamed requests get the anonymous id."""
    joined_df = lookup_join(requests, names, "name", "left", spread_by="seq")
    return joined_df.fillna(ANONYMOUS_USER_ID, ["user_id"])


def resolve_rating_requests(
    requests: DataFrame,
    lake_movies: DataFrame,
    lake_users: DataFrame,
    top_user_id: int,
    top_rating_id: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved user names and ratings. Only an accepted rating can create a user."""
    validated_df = materialize(
        validate_rating_requests(requests, get_known_movie_ids(lake_movies))
    )
    names = resolve_user_names(validated_df.filter(accepted()), lake_users, top_user_id)
    return names, assign_rating_ids(validated_df, names, top_rating_id)
