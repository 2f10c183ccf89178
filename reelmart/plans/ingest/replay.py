"""Resolve movie, user and rating requests together, so that each sees the rows appended by earlier requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    when,
)

from reelmart.functions.text import trim
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import (
    with_global_position,
    with_running_max,
    with_running_sum,
)
from reelmart.plans.ingest.decisions import (
    allocate_user_ids,
    assign_rating_ids,
    resolve_movie_requests,
    lookup_user_by_name,
)
from reelmart.plans.ingest.validation import (
    accepted,
    validate_rating_requests,
    validate_user_requests,
    get_known_movie_ids,
)
from reelmart.sources.scratch import materialize


def _find_implicit_users(unknown_names: DataFrame, signups: DataFrame) -> DataFrame:
    """Return the names whose first rating precedes any accepted sign-up with that name."""
    first_signups = (
        signups.filter(accepted())
        .groupBy(trim("name").alias("name"))
        .agg(F.min("seq").alias("signed_up"))
    )
    implicit_users = unknown_names.join(first_signups, "name", "left").filter(
        "signed_up IS NULL OR seq < signed_up"
    )
    return implicit_users.select("seq", "name", lit(True).alias("by_rating"))


def _contest(newcomers: DataFrame, contested: DataFrame, top_id: int) -> DataFrame:
    """Return the small subset of rows needed to resolve the contested ratings, in arrival order.

    The subset holds those ratings, the supplied ids that may advance the id counter, and a probe row for each sign-up
    that would create the user before one of the ratings does. The running count `automatic` summarizes all other rows.
    A sign-up's requested id (`wanted`) is available only if the counter skips it. Only the first jump to or past
    that id can do so, so the probe is placed immediately before that jump.
    """
    supplied_id = col("supplied")
    auto_id_count = col("automatic")
    candidate_users = union_by_name(
        [newcomers, contested.withColumn("contested", lit(True))]
    )
    ordered_df = with_global_position(
        candidate_users.select("seq", "by_rating", "name", "supplied", "contested"),
        "seq",
        "by_rating",
    )
    running_count_df = with_running_sum(
        ordered_df,
        "automatic",
        (supplied_id.isNull() & col("contested").isNull()).cast("long"),
    )
    running_max_df = with_running_max(
        running_count_df, "base", supplied_id - auto_id_count, top_id
    )
    counter_events = running_max_df.filter("contested OR supplied - automatic = base")
    counter_events = materialize(
        counter_events.selectExpr(
            "position AS place", "name", "supplied", "contested", "automatic"
        )
    )

    signups = newcomers.filter(supplied_id > top_id).select(
        "seq", trim("name").alias("name"), supplied_id.alias("wanted")
    )
    matching_signups = lookup_join(
        signups,
        contested.selectExpr("name", "seq AS rated_at"),
        "name",
        spread_by="seq",
    )
    counter_jumps = counter_events.filter(supplied_id.isNotNull()).selectExpr(
        "supplied AS wanted", "place AS jump"
    )
    ordered_by_id_df = with_global_position(
        union_by_name([counter_jumps, matching_signups.filter("seq <= rated_at")]),
        desc("wanted"),
        asc_nulls_last("jump"),
    )
    first_jump_df = with_running_max(
        ordered_by_id_df, "earliest", -col("jump"), -(1 << 62)
    ).filter("jump IS NULL")
    probes = first_jump_df.selectExpr("-earliest AS place", "name", "wanted")
    probes = lookup_join(
        probes, counter_events.select("place", "automatic"), "place", spread_by="wanted"
    )
    return with_global_position(
        union_by_name([probes, counter_events]), "place", asc_nulls_last("wanted")
    )


def _resolve_user_conflicts(
    newcomers: DataFrame, contested: DataFrame, top_id: int
) -> DataFrame:
    """Return the contested ratings that create a user, using fixed-point iteration.

    A created user can take the id that a later sign-up requests, and a rejected sign-up leaves its user to be created
    by a later rating. Each iteration starts from the users created in the previous one. That set grows monotonically,
    and once it converges it matches the result of sequential processing.
    """
    conflict_events = _contest(newcomers, contested, top_id)
    created_users = contested.limit(0)
    previous_count = None
    while previous_count != (previous_count := created_users.count()):
        flagged_df = lookup_join(
            conflict_events,
            created_users.select("name", "by_rating"),
            "name",
            "left",
            spread_by="position",
        )
        running_count_df = with_running_sum(
            flagged_df, "creations", expr("IF(contested AND by_rating, 1L, 0L)")
        )
        running_max_df = with_running_max(
            running_count_df, "base", expr("supplied - automatic - creations"), top_id
        )
        registered_names = running_max_df.filter(
            "wanted > base + automatic + creations"
        ).select("name")
        created_users = materialize(
            contested.join(registered_names, "name", "left_anti")
        )
    return created_users


def _resolve_new_users(
    signups: DataFrame, unknown_names: DataFrame, top_id: int
) -> DataFrame:
    """Allocate ids from a shared counter to sign-ups and to users implicitly created by ratings.

    A rating is contested if all earlier sign-ups with its user name request ids that the counter might reach first.
    """
    uncontested = _find_implicit_users(unknown_names, signups)
    conflict_free_signups = signups.filter(
        col("supplied").isNull() | (col("supplied") <= top_id)
    )
    contested = materialize(
        _find_implicit_users(unknown_names, conflict_free_signups).join(
            uncontested, "seq", "left_anti"
        )
    )
    new_users = union_by_name([signups, uncontested])
    if not contested.isEmpty():
        new_users = union_by_name(
            [new_users, _resolve_user_conflicts(new_users, contested, top_id)]
        )
    return allocate_user_ids(new_users, top_id, "seq", "by_rating")


def resolve_all_requests(
    requests: Mapping[str, DataFrame],
    lake_movies: DataFrame,
    lake_users: DataFrame,
    top_ids: Mapping[str, int],
) -> dict[str, DataFrame]:
    """Return the resolved requests by table. Ties on `seq` are broken in the order movie, user, rating.

    Users implicitly created by a rating are flagged `by_rating`.
    """
    movies = resolve_movie_requests(requests["movies"], top_ids["movies"])
    new_movies = movies.filter(accepted()).selectExpr(
        "CAST(id AS STRING) AS movie_id", "seq AS added_at"
    )
    first_added_at = when(count("*") == count("added_at"), F.min("added_at")).alias(
        "added_at"
    )
    known_movies = (
        union_by_name([get_known_movie_ids(lake_movies), new_movies])
        .groupBy("movie_id")
        .agg(first_added_at)
    )
    ratings = materialize(validate_rating_requests(requests["ratings"], known_movies))

    names = materialize(lookup_user_by_name(ratings.filter(accepted()), lake_users))
    signups = materialize(
        validate_user_requests(requests["users"], lake_users)
    ).withColumn("by_rating", lit(False))
    new_users = _resolve_new_users(
        signups.filter(accepted()), names.filter("known_id IS NULL"), top_ids["users"]
    )

    users_by_name = new_users.filter(accepted()).groupBy(trim("name").alias("name"))
    first_user_ids = users_by_name.agg(min_by("id", "position").alias("id"))
    user_id = coalesce("known_id", col("id").cast("string")).alias("user_id")
    user_ids = materialize(
        names.join(first_user_ids, "name", "left").select("name", user_id)
    )
    return {
        "movies": movies,
        "users": union_by_name([new_users, signups.filter(~accepted())]),
        "ratings": assign_rating_ids(ratings, user_ids, top_ids["ratings"]),
    }
