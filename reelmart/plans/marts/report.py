"""The analytics report generated after every load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    row_number,
    when,
)

from reelmart.operators.frames import labelled
from reelmart.plans.marts import core
from reelmart.session import run_concurrently
from reelmart.sources.exports import export_json
from reelmart.sources.scratch import materialize

# Sections in report order, each with the select expressions for its standalone export.
SECTIONS = {
    "top_movies": ("label AS title", "genre", "avg_score", "total_ratings"),
    "best_genre": ("label AS genre", "avg_score", "total_ratings"),
    "top_country": ("label AS country", "total_ratings AS total_reviews"),
    "avg_rating_by_age_group": ("label AS age_group", "avg_score", "total_ratings"),
}
_SECTION_NUMBERS = {name: number for number, name in enumerate(SECTIONS, start=1)}


@dataclass(frozen=True)
class Report:
    """A load report. `rows` holds all sections as (section, position, label, genre, avg_score, total_ratings)."""

    rows: DataFrame

    @classmethod
    def run(cls, movies: DataFrame, users: DataFrame, ratings: DataFrame) -> "Report":
        """Compute the report. Ratings are scanned twice: once to aggregate by movie and once by user."""
        totals = {
            "titles": core.aggregate_by_title(movies, ratings),
            "audiences": core.aggregate_by_audience(users, ratings),
        }
        title_totals, audience_totals = run_concurrently(
            ratings.sparkSession, totals, lambda name: materialize(totals[name])
        ).values()
        marts = [
            core.top_movies(title_totals),
            core.best_genre(title_totals),
            core.top_country(audience_totals),
            core.avg_score_by(audience_totals, "age_group"),
        ]
        combined = labelled(
            "section", dict(zip(_SECTION_NUMBERS.values(), map(core.as_listing, marts)))
        )
        # Break ties on average score by name for age groups, and by descending rating count in all other sections.
        count_tiebreaker = when(
            col("section") != _SECTION_NUMBERS["avg_rating_by_age_group"],
            col("total_ratings"),
        )
        sort_keys = [
            desc_nulls_first("avg_score"),
            count_tiebreaker.desc(),
            asc_nulls_last("label"),
            asc_nulls_last("genre"),
        ]
        position = row_number().over(Window.partitionBy("section").orderBy(*sort_keys))
        return cls(
            combined.select(
                "section", position.alias("position"), *combined.columns[1:]
            )
        )

    def section(self, name: str) -> DataFrame:
        """Return one section ordered by position, with its section-specific column names."""
        return (
            self.rows.filter(col("section") == _SECTION_NUMBERS[name])
            .orderBy("position")
            .selectExpr(*SECTIONS[name])
        )

    def store(self, output_path: str) -> "Report":
        return Report(export_json(self.rows, output_path))

    def deliver(self, output_path: str) -> "Report":
        """Write the full report and each of its sections as JSON records, and return the stored report."""
        stored_report = self.store(f"{output_path}/all")

        def write_section(name: str) -> None:
            export_json(stored_report.section(name), f"{output_path}/{name}")

        run_concurrently(self.rows.sparkSession, SECTIONS, write_section)
        return stored_report
