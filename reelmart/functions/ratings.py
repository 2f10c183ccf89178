"""Expressions for scores, age groups and the additive measures that all marts are built from."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from reelmart.functions.numbers import rounded_ratio
from reelmart.functions.text import as_column
from reelmart.schemas import MAX_SCORE, MIN_SCORE

# The lowest score that counts as liking a movie.
MIN_LIKED_SCORE = 4

# Age bands keyed by exclusive upper bound. All other ages, including NULL, fall into the last band.
AGE_BANDS = {20: "under 20", 30: "20s", 40: "30s", 50: "40s"}
LAST_AGE_BAND = "50+"
AGE_GROUPS = (*AGE_BANDS.values(), LAST_AGE_BAND)
AGE_GROUP_SQL = "CASE {} ELSE '{}' END".format(
    " ".join(
        f"WHEN age < {upper_bound} THEN '{band}'"
        for upper_bound, band in AGE_BANDS.items()
    ),
    LAST_AGE_BAND,
)

# Sum of scores, count of non-null scores, and count of all ratings.
TOTAL_COLUMNS = ("score_sum", "scored", "total_ratings")


def age_group() -> Column:
    """Bucket the `age` column into age groups."""
    return expr(AGE_GROUP_SQL).alias("age_group")


def in_score_range(score: Column | str) -> Column:
    return as_column(score).between(MIN_SCORE, MAX_SCORE)


def score_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute `TOTAL_COLUMNS` from ratings."""
    return [
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
        F.count("*").alias("total_ratings"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(column).alias(column) for column in columns]


def or_zero(count: str) -> Column:
    return coalesce(count, lit(0)).alias(count)


def avg_score() -> Column:
    """Compute the average score from pre-aggregated totals, rounded to two decimal places."""
    return rounded_ratio(col("score_sum").cast("decimal(19,0)"), "scored").alias(
        "avg_score"
    )
