"""SQL view definitions for the marts, and helpers to run SQL scripts against the warehouse."""

import re
from collections.abc import Iterator, Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.ratings import AGE_GROUP_SQL
from reelmart.operators.frames import bind_to_session
from reelmart.plans.marts.core import TOP_MOVIES_LIMIT
from reelmart.session import create_isolated_session
from reelmart.sources.warehouse import Warehouse


def _mart_sql(
    group_cols: str, dimension: str, join_key: str, order_by_suffix: str
) -> str:
    """Build a mart query. Ratings are pre-aggregated by join key to avoid skew from hot movies or users."""
    return f"""
        SELECT {group_cols},
               CAST(round(try_divide(CAST(sum(score_sum) AS DECIMAL(19, 0)), sum(scored)), 2) AS DOUBLE) AS avg_score,
               sum(rating_count) AS total_ratings
        FROM (SELECT {join_key} AS id, sum(score) AS score_sum, count(score) AS scored, count(*) AS rating_count
              FROM ratings GROUP BY {join_key})
        JOIN {dimension} USING (id)
        GROUP BY ALL
        ORDER BY avg_score DESC NULLS FIRST, {order_by_suffix}"""


MART_VIEWS = {
    "top_movies": _mart_sql(
        "title, genre",
        "movies",
        "movie_id",
        f"total_ratings DESC, title, genre NULLS LAST LIMIT {TOP_MOVIES_LIMIT}",
    ),
    "avg_rating_by_country": _mart_sql(
        "country", "users", "user_id", "country NULLS LAST"
    ),
    "avg_rating_by_age_group": _mart_sql(
        f"{AGE_GROUP_SQL} AS age_group", "users", "user_id", "age_group"
    ),
    "best_genre": _mart_sql(
        "genre", "movies", "movie_id", "total_ratings DESC, genre NULLS LAST LIMIT 1"
    ),
}

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def register_marts(warehouse: Warehouse) -> None:
    """Create or replace the four mart views. They reflect later appends and loads to the underlying tables."""
    warehouse.create()
    for name, query in MART_VIEWS.items():
        warehouse.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def create_session_with_views(tables: Mapping[str, DataFrame]) -> SparkSession:
    """Create an isolated session with movies, users, ratings and the marts as temporary views. No data is copied or stored."""
    session = create_isolated_session(tables["ratings"].sparkSession)
    for name, df in tables.items():
        bind_to_session(session, df).createTempView(name)
    for name, query in MART_VIEWS.items():
        session.sql(query).createTempView(name)
    return session


def read_bundled_script(name: str = "analyst_questions") -> str:
    """Read a SQL script from this package. The default one queries the best genre, most-rated titles and top country."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def run_script(
    sql_runner: Warehouse | SparkSession, script: str
) -> Iterator[DataFrame]:
    """Run semicolon-separated statements in order, yielding each result before the next statement starts."""
    for statement in _STATEMENT_PATTERN.findall(script):
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip():
            yield sql_runner.sql(statement)
