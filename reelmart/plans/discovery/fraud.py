"""Fraud scoring for accounts and movies. The marts count every rating, which makes them open to manipulation.

There are four signals, each ranging from 0 to 1:

* `stuffing`: the fraction of an account's or movie's ratings that are repeats beyond what rewatching explains.
* `copying`: the similarity between an account's movie set and that of its closest matching account.
* `lockstep`: how closely a movie matches another in receiving the same scores from the same accounts. This
  detects the targets of a fraud ring even when its accounts also rate other movies as camouflage.
* `isolation`: whether a movie is rated by a group of accounts that is disconnected from the main user base.

Copying is averaged over a movie's ratings. Lockstep and isolation are averaged over an account's ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.functions.ratings import (
    TOTAL_COLUMNS,
    avg_score,
    score_total_aggs,
    sum_columns,
)
from reelmart.operators.cooccurrence import find_top_similar_items
from reelmart.operators.frames import labelled
from reelmart.operators.groups import aggregate_small_groups
from reelmart.operators.joins import lookup_join
from reelmart.operators.star import drop_null_foreign_keys
from reelmart.plans.discovery.communities import find_movie_components
from reelmart.plans.discovery.copycats import group_identical_sets, find_similar_sets
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize

# Number of times an account can rate the same movie before further ratings count as stuffing.
MAX_LEGITIMATE_REPEATS = 3
# Pseudo-count of legitimate raters that smooths a movie's signals, so that small samples are weaker evidence.
LEGITIMATE_PRIOR_COUNT = 3
# A component is isolated if its account count is below this fraction of the largest component's.
ISOLATED_COMPONENT_SHARE = 0.1
# (lower, upper) per signal: no risk up to the lower bound, which legitimate raters also reach; full risk at the upper.
SIGNAL_THRESHOLDS = {
    "stuffing": (0.15, 0.6),
    "copying": (0.5, 0.9),
    "lockstep": (0.33, 0.7),
    "isolation": (0.0, 1.0),
}
RISK_THRESHOLD = 0.5


def _aggregate_user_movie_totals(ratings: DataFrame) -> DataFrame:
    """Total the ratings per user and movie, sorted by user to improve compression and map-side aggregation."""
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(*score_total_aggs())
        .sortWithinPartitions("user_id")
    )


def _compute_copying_signal(pairs: DataFrame) -> DataFrame:
    sets = group_identical_sets(pairs)
    similarities = find_similar_sets(pairs, sets).select(
        explode(array("a", "b")).alias("original"), "similarity"
    )
    max_similarities = similarities.groupBy("original").agg(
        F.max("similarity").alias("similarity")
    )
    matched = lookup_join(
        sets, max_similarities, "original", "left", spread_by="user_id"
    )
    return matched.selectExpr("user_id", "IF(copies > 1, 1, similarity) AS copying")


def _vote_key() -> Column:
    """Build a (user, score) key. In-range values are bit-packed, which compresses better than the hash fallback."""
    user_id = col("user_id").cast("long")
    score = F.round(try_divide("score_sum", "scored"))
    is_packable = user_id.between(0, 1 << 40) & score.between(0, 7)
    return (
        when(is_packable, user_id * 8 + score.cast("long"))
        .otherwise(xxhash64(user_id, score))
        .alias("vote")
    )


def _compute_lockstep_signal(pairs: DataFrame) -> DataFrame:
    """Return each movie's highest smoothed Jaccard similarity to another movie, based on (user, score) votes."""

    def smoothed_jaccard(overlap, size_a, size_b):
        return overlap / (size_a + size_b - overlap + LEGITIMATE_PRIOR_COUNT)

    top_matches = find_top_similar_items(
        pairs.select(_vote_key(), "movie_id"),
        "vote",
        "movie_id",
        smoothed_jaccard,
        at_least=2,
        count=1,
    )
    return top_matches.selectExpr("a AS movie_id", "closeness AS lockstep")


def _compute_isolation_signal(pairs: DataFrame) -> DataFrame:
    """Score the movies in isolated components.

    The signal is 0 for a single-account component and grows with the component's account count and the
    movie's rating count.
    """
    movies = materialize(find_movie_components(pairs))
    sizes = materialize(
        movies.groupBy("component").agg(F.sum("user_count").alias("accounts"))
    )
    isolated_components = sizes.filter(
        col("accounts")
        < ISOLATED_COMPONENT_SHARE * (sizes.agg(F.max("accounts")).first()[0] or 0)
    )
    isolated_movies = lookup_join(
        movies, isolated_components, "component", spread_by="movie_id"
    )
    return isolated_movies.selectExpr(
        "movie_id",
        f"(1 - 1 / accounts) * ratings / (ratings + {LEGITIMATE_PRIOR_COUNT}) AS isolation",
    )


def _risk_score() -> Column:
    """Return the probability that at least one signal is a true positive, assuming independence (noisy-OR)."""
    prob_legitimate = lit(1.0)
    for signal, (lower, upper) in SIGNAL_THRESHOLDS.items():
        prob_legitimate *= least(
            lit(1.0), greatest(lit(0.0), (upper - col(signal)) / (upper - lower))
        )
    return 1 - prob_legitimate


def _rating_weighted_means(*signals: str, further: int = 0) -> list[Column]:
    total_weight = F.sum("total_ratings") + further
    return [
        (zeroifnull(F.sum(col(name) * col("total_ratings"))) / total_weight).alias(name)
        for name in signals
    ]


def _stuffing_signal() -> Column:
    excess_ratings = greatest(col("total_ratings") - MAX_LEGITIMATE_REPEATS, lit(0))
    return (F.sum(excess_ratings) / F.sum("total_ratings")).alias("stuffing")


def _score_accounts(
    pairs: DataFrame, copying_signal: DataFrame, movie_signals: DataFrame
) -> DataFrame:
    return (
        lookup_join(pairs, movie_signals, "movie_id", "left", spread_by="user_id")
        .groupBy("user_id")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            _stuffing_signal(),
            *_rating_weighted_means("lockstep", "isolation"),
        )
        .join(copying_signal, "user_id", "left")
        .fillna(0, ["copying"])
        .withColumn("risk", _risk_score())
    )


def _score_movies(
    pairs: DataFrame, account_scores: DataFrame, movie_signals: DataFrame
) -> DataFrame:
    trust = when(col("scored") > 0, 1 - col("risk"))
    user_score = try_divide("score_sum", "scored")
    trusted_score = try_divide(F.sum(trust * user_score), F.sum(trust)).alias(
        "trusted_score"
    )
    return (
        lookup_join(
            pairs,
            account_scores.select("user_id", "copying", "risk"),
            "user_id",
            spread_by="movie_id",
        )
        .groupBy("movie_id")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            _stuffing_signal(),
            *_rating_weighted_means("copying", further=LEGITIMATE_PRIOR_COUNT),
            trusted_score,
        )
        .join(movie_signals, "movie_id", "left")
        .fillna(0, ["lockstep", "isolation"])
        .withColumn("risk", _risk_score())
    )


def detect_rating_fraud(
    movies: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the fraud signals, `risk` and mean score for each account and movie with at least one rating.

    Movies also get a `trusted_score`: the mean of one vote per account, weighted by 1 minus the account's risk.
    """
    pairs = materialize(
        aggregate_small_groups(
            drop_null_foreign_keys(ratings), "user_id", _aggregate_user_movie_totals
        )
    )
    signals = run_concurrently(
        pairs.sparkSession,
        [_compute_copying_signal, _compute_lockstep_signal, _compute_isolation_signal],
        lambda compute_signal: materialize(compute_signal(pairs)),
    )
    movie_signals = materialize(
        signals[_compute_lockstep_signal].join(
            signals[_compute_isolation_signal], "movie_id", "full"
        )
    )
    account_scores = materialize(
        _score_accounts(pairs, signals[_compute_copying_signal], movie_signals)
    )

    def join_labels(scores: DataFrame, id_col: str, labels: DataFrame) -> DataFrame:
        return scores.withColumnRenamed(id_col, "id").join(
            labels.toDF("id", "label"), "id", "left"
        )

    scores_by_kind = {
        "user": join_labels(account_scores, "user_id", users.select("id", "name")),
        "movie": join_labels(
            _score_movies(pairs, account_scores, movie_signals),
            "movie_id",
            movies.select("id", "title"),
        ),
    }
    metric_cols = [
        F.round(name, 4).alias(name)
        for name in ("trusted_score", *SIGNAL_THRESHOLDS, "risk")
    ]
    report = labelled("kind", scores_by_kind).select(
        "kind", "id", "label", "total_ratings", avg_score(), *metric_cols
    )
    return report.withColumn("suspicious", col("risk") >= RISK_THRESHOLD)
