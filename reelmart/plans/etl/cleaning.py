"""Parse, deduplicate and validate lake rows, recording a reason for each rejected row.

A row is loaded only if it parses, is the first parseable row for its id, and satisfies the warehouse
constraints. If that first row violates a constraint, later rows with the same id are still rejected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from reelmart.functions.numbers import cut, fill_zero
from reelmart.functions.ratings import in_score_range
from reelmart.functions.text import fill_unknown, strip, unless_missing
from reelmart.operators.constraints import with_foreign_key_flags
from reelmart.operators.frames import (
    quoted,
    with_columns_once,
    with_columns_once_unfused,
)
from reelmart.operators.groups import deduplicate_by_key
from reelmart.operators.joins import HotKeys, KeySample, with_membership_flag
from reelmart.operators.sizing import choose_bounded_partition_count
from reelmart.schemas import COLUMNS, FOREIGN_KEYS, REQUIRED_TEXT_COLUMNS
from reelmart.session import shuffle_partitions
from reelmart.sources.csv_files import column_names
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import get_compression_codec

BAD_NUMBER = "bad_number"
OUT_OF_RANGE = "out_of_range"
DUPLICATE = "duplicate"
MISSING_TEXT = "missing_text"
UNKNOWN_USER = "unknown_user"
UNKNOWN_MOVIE = "unknown_movie"
VIOLATIONS = (MISSING_TEXT, UNKNOWN_USER, UNKNOWN_MOVIE)


def _clean_required_text(text: str) -> Column:
    return strip(unless_missing(text))


_NUMBER_PARSERS = {
    "movies": {"id": cut, "year": fill_zero},
    "users": {"id": cut, "age": fill_zero},
    "ratings": {"id": cut, "user_id": cut, "movie_id": cut, "score": cut},
}
_TEXT_PARSERS = {
    "movies": {"title": _clean_required_text, "genre": fill_unknown},
    "users": {"name": _clean_required_text, "country": fill_unknown},
    "ratings": {},
}


def rename_columns(
    raw: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalise column names, then apply the source-specific renames in `mapping`."""
    return raw.toDF(*column_names(raw.columns)).withColumnsRenamed(dict(mapping or {}))


def parse_columns(table: str, df: DataFrame) -> DataFrame:
    """Parse a table's four string columns, setting `reason` for invalid numbers and out-of-range scores."""
    parsers = _NUMBER_PARSERS[table] | _TEXT_PARSERS[table]
    parsed = with_columns_once_unfused(
        df, **{column: parsers[column](column) for column in COLUMNS[table]}
    )
    reason = when(
        expr(" OR ".join(f"{column} IS NULL" for column in _NUMBER_PARSERS[table])),
        BAD_NUMBER,
    )
    if table != "ratings":
        return parsed.withColumn("reason", reason)
    reason = reason.when(~in_score_range("score"), OUT_OF_RANGE)
    return parsed.withColumns({"reason": reason, "score": col("score").try_cast("int")})


def _truncated_columns(table: str) -> list[str]:
    return [name for name, parser in _NUMBER_PARSERS[table].items() if parser is cut]


def _transform_raw_numbers(
    table: str, transform: Callable[[Column, Column], Column]
) -> Column:
    """Return `raw` with each truncated integer field set to `transform(raw_text, parsed_value_as_string)`."""
    raw = col("raw")
    for name in _truncated_columns(table):
        raw = raw.withField(name, transform(col("raw")[name], col(name).cast("string")))
    return raw


def foreign_key_reject_reason() -> Column:
    """Return the reject reason for a rating flagged by `with_foreign_key_flags`, or NULL if both keys exist."""
    return when(~col("user_known"), UNKNOWN_USER).when(
        ~col("movie_known"), UNKNOWN_MOVIE
    )


@dataclass(frozen=True)
class Cleaning:
    """Cleaning pipeline for one lake table.

    `lines` holds every lake row with its typed columns, its `raw` fields, and a `reason` if parsing failed.
    A raw field equal to the string form of its typed value is set to NULL to avoid carrying it twice.
    All shuffles share one `sample` for hot key detection.
    """

    table: str
    lines: DataFrame
    sample: KeySample
    parents: Mapping[str, DataFrame] | None = None
    store_lines: bool = False
    store: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(cls, table: str, raw: DataFrame, store_lines: bool = False) -> "Cleaning":
        """Build the pipeline for a standalone table. Set `store_lines` to validate only once if `rejects` is also needed."""
        raw = rename_columns(raw)
        raw_fields = struct(
            *(quoted(name) for name in raw.columns if name != "line_no")
        )
        lines = parse_columns(
            table, raw.select("line_no", *COLUMNS[table], raw_fields.alias("raw"))
        )
        keys = {
            name: cut(name)
            for name in ("id", *(FOREIGN_KEYS if table == "ratings" else ()))
        }
        sample = KeySample(raw.select(*keys), lambda df: with_columns_once(df, **keys))
        return cls(
            table,
            lines.withColumn("raw", _transform_raw_numbers(table, nullif)),
            sample,
            store_lines=store_lines,
        )

    def referring_to(self, parents: Mapping[str, DataFrame]) -> "Cleaning":
        """Return a copy that also rejects ratings whose user or movie is missing from `parents`."""
        return replace(self, parents=parents)

    def storing_with(self, store: Callable[[DataFrame], DataFrame]) -> "Cleaning":
        """Return a copy that writes and rereads validated rows via `store`, for callers that need their location."""
        return replace(self, store=store)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Set `reason` to the violated constraint, if any, for rows that are not already rejected."""
        if self.table in REQUIRED_TEXT_COLUMNS:
            flagged = df
            violation = when(
                col(REQUIRED_TEXT_COLUMNS[self.table]).isNull(), MISSING_TEXT
            )
        elif self.parents:
            flagged = with_foreign_key_flags(df, self.parents, "line_no", self.sample)
            violation = foreign_key_reject_reason()
        else:
            return df
        return flagged.withColumn("reason", coalesce("reason", violation)).select(
            *df.columns
        )

    def firsts(self) -> DataFrame:
        """Return the first parseable row for each id, with a `reason` if it violates a constraint."""
        deduplicated = deduplicate_by_key(
            self.lines.filter("reason IS NULL").drop("raw", "reason"), "id", "line_no"
        )
        return self._checked(
            deduplicated.withColumn("reason", lit(None).cast("string"))
        )

    def loaded(self, *extra_columns: str) -> DataFrame:
        """Return the valid, deduplicated rows to load into the warehouse table."""
        return (
            self.firsts()
            .filter("reason IS NULL")
            .select(*COLUMNS[self.table], *extra_columns)
        )

    def _with_first_lines(self) -> DataFrame:
        """Add each id's `first_line_no` to its parseable rows, in one shuffle.

        Unparseable rows and hot ids are salted to avoid skew. The few hot ids are aggregated in a separate pass.
        """
        lines = self.lines
        is_parseable = col("reason").isNull()
        hot_keys = HotKeys.of(
            self.sample.rows.filter("id IS NOT NULL"),
            ["id"],
            shuffle_partitions(lines.sparkSession),
        )
        salted = lines.withColumn(
            "_apart", when(~is_parseable | hot_keys.is_hot(), col("line_no"))
        )
        repartitioned = salted.repartition(
            choose_bounded_partition_count(lines, weight=0.25), "id", "_apart"
        )
        first_line_no = F.min("line_no").over(Window.partitionBy("id", "_apart"))
        annotated = repartitioned.withColumn("first_line_no", first_line_no).drop(
            "_apart"
        )
        if not hot_keys:
            return annotated
        hot_first_lines = (
            lines.filter(is_parseable & hot_keys.is_hot())
            .groupBy("id")
            .agg(F.min("line_no").alias("_first"))
        )
        annotated = annotated.join(
            broadcast(materialize(hot_first_lines)), "id", "left"
        )
        return annotated.withColumn(
            "first_line_no", coalesce("_first", "first_line_no")
        ).drop("_first")

    @cached_property
    def _judged(self) -> DataFrame:
        """All rows with their final `reason`. With `store_lines`, only rejected rows keep `line_no` and `raw`."""
        first_line_no = expr(
            "IF(reason IS NULL AND line_no > first_line_no, first_line_no, NULL)"
        )
        reason = when(first_line_no.isNotNull(), DUPLICATE).otherwise(col("reason"))
        validated = self._checked(
            self._with_first_lines().withColumns(
                {"reason": reason, "first_line_no": first_line_no}
            )
        )
        if not self.store_lines:
            return validated
        is_rejected = col("reason").isNotNull()
        pruned = validated.withColumns(
            {name: when(is_rejected, col(name)) for name in ("line_no", "raw")}
        )
        return (
            self.store(pruned)
            if self.store
            else materialize(pruned, compression=get_compression_codec(self.table))
        )

    def rejects(self) -> DataFrame:
        """Return the rejected lake rows as (line_no, raw, reason, first_line_no)."""
        raw = _transform_raw_numbers(self.table, coalesce).alias("raw")
        return self._judged.filter("reason IS NOT NULL").select(
            "line_no", raw, "reason", "first_line_no"
        )

    def all_but(self, rejects: DataFrame) -> DataFrame:
        """Return the same rows as `loaded` without revalidating, once `rejects` has been persisted."""
        if self.store_lines:
            return self._judged.filter("reason IS NULL").select(*COLUMNS[self.table])
        parseable_rows = self.lines.filter("reason IS NULL")
        flagged = with_membership_flag(
            parseable_rows,
            rejects.select("line_no"),
            "rejected",
            spread_by="id",
            keys_like=rejects,
        )
        return flagged.filter("NOT rejected").select(*COLUMNS[self.table])


def clean_movies(raw: DataFrame) -> DataFrame:
    """Return one typed row per movie id, with a trimmed title and defaults for missing genre and year."""
    return Cleaning.of("movies", raw).loaded()


def clean_users(raw: DataFrame) -> DataFrame:
    """Return one typed row per user id, with a trimmed name and defaults for missing age and country."""
    return Cleaning.of("users", raw).loaded()


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return the first rating per id with four numeric fields and a score from 1 to 5. Foreign keys are not checked."""
    return Cleaning.of("ratings", raw).loaded()


def clean_lake(
    raw_tables: Mapping[str, DataFrame], store_lines: bool = False
) -> dict[str, Cleaning]:
    """Clean all three tables as a refresh does, checking rating foreign keys against movies and users."""
    cleaned = {
        table: Cleaning.of(table, raw_tables[table]) for table in REQUIRED_TEXT_COLUMNS
    }
    parents = {table: cleaning.loaded() for table, cleaning in cleaned.items()}
    return cleaned | {
        "ratings": Cleaning.of(
            "ratings", raw_tables["ratings"], store_lines
        ).referring_to(parents)
    }
