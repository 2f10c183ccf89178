"""Warehouse constraint checks and column profiling on the raw lake tables, without sampling."""

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    create_map,
    explode,
    getbit,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from reelmart.functions.numbers import cut, floor_div, number
from reelmart.functions.ratings import avg_score, in_score_range, sum_columns
from reelmart.functions.text import is_missing, strip, trim, unless_missing
from reelmart.operators import constraints
from reelmart.operators.frames import (
    union_with_table_name,
    labelled,
    quoted,
    union_by_name,
    with_columns_once,
)
from reelmart.operators.ordering import with_global_position, with_previous_row
from reelmart.operators.sizing import choose_bounded_partition_count
from reelmart.operators.star import join_rating_totals
from reelmart.plans.etl.cleaning import clean_lake
from reelmart.plans.listings.catalog import NO_RATING, movie_catalog
from reelmart.schemas import COLUMNS, FOREIGN_KEYS, REQUIRED_TEXT_COLUMNS

RawTables = Mapping[str, DataFrame]

# A task counts the values of this many Arrow batches at a time, about 200,000 rows.
BATCHES_AT_ONCE = 20


def check_primary_key(raw_tables: RawTables) -> DataFrame:
    """Return duplicate or unparseable ids. `variants` > 1 means that the rows have conflicting values."""

    def find_invalid_keys(table: str) -> DataFrame:
        variants = (
            with_columns_once(raw_tables[table], id=cut("id"))
            .groupBy(*COLUMNS[table])
            .agg(
                F.count("*").alias("row_count"),
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
            )
        )
        key_stats = variants.groupBy("id").agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("variants"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        return key_stats.filter("row_count > 1 OR id IS NULL")

    return union_with_table_name(
        {table: find_invalid_keys(table) for table in raw_tables}
    )


def check_not_null(raw_tables: RawTables) -> DataFrame:
    """Return movies with a missing title and users with a missing name."""

    def find_missing_values(table: str, column: str) -> DataFrame:
        violations = constraints.check_not_null(
            raw_tables[table].withColumn("value", unless_missing(column)), "value"
        )
        return violations.selectExpr(
            "line_no", "id AS raw_id", f"{column} AS raw_value"
        )

    return union_with_table_name(
        {
            table: find_missing_values(table, column)
            for table, column in REQUIRED_TEXT_COLUMNS.items()
        }
    )


def check_foreign_key(raw_tables: RawTables) -> DataFrame:
    """Return numeric user and movie ids in ratings that match no parent row in the lake, valid or not.

    Ratings are scanned once. If the ids are too many to broadcast, adaptive execution splits the join's hot keys.
    """
    foreign_key_map = create_map(
        *(expr for column in FOREIGN_KEYS for expr in (lit(column), cut(column)))
    )
    references = raw_tables["ratings"].select(
        "line_no", "id", explode(foreign_key_map).alias("column_name", "missing_id")
    )
    parent_tables = {
        column: with_columns_once(raw_tables[parent], missing_id=cut("id"))
        for column, parent in FOREIGN_KEYS.items()
    }
    parent_keys = (
        labelled("column_name", parent_tables)
        .select("column_name", "missing_id")
        .distinct()
    )
    orphans = references.filter("missing_id IS NOT NULL").join(
        parent_keys, parent_keys.columns, "left_anti"
    )
    return orphans.selectExpr("line_no", "column_name", "missing_id", "id AS raw_id")


def check_score_range(raw_ratings: DataFrame) -> DataFrame:
    """Return numeric scores outside 1 to 5, flagging those that cleaning would truncate into range and keep."""
    ratings = raw_ratings.selectExpr("line_no", "id AS raw_id", "score AS raw_score")
    violations = constraints.check_score_range(
        with_columns_once(ratings, score=number("raw_score"))
    )
    valid_after_truncation = in_score_range(col("score").cast("long"))
    return violations.withColumns(
        {
            "score": trim("raw_score").try_cast("double"),
            "kept_by_cleaning": valid_after_truncation,
        }
    )


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts that pre-aggregate frequent values without holding all of a task's values in memory."""
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        for index, column in enumerate(pa.Table.from_batches(chunk).columns):
            values, counts = column.value_counts().flatten()
            yield pa.record_batch(
                {
                    "place": pa.repeat(index, len(values)),
                    "value": values,
                    "count": counts,
                }
            )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, value, count), plus a zero-count row per column so that empty tables are included."""
    columns = [name for name in df.columns if name != "line_no"]
    string_df = df.select(
        *(
            quoted(name).cast("string").alias(f"_{index}")
            for index, name in enumerate(columns)
        )
    )
    partial_counts = string_df.mapInArrow(
        _count_values_per_batch, "place BIGINT, value STRING, count BIGINT"
    )
    repartitioned = partial_counts.repartition(
        choose_bounded_partition_count(df, weight=2), "place", "value"
    )
    counts = repartitioned.groupBy("place", "value").agg(*sum_columns("count"))
    named_counts = counts.select(
        lit(columns)[col("place").cast("int")].alias("column_name"), "value", "count"
    )
    one_row = df.sparkSession.range(1, numPartitions=1).toDF("count")
    zero_counts = one_row.withColumn("column_name", explode(lit(columns)))
    return union_by_name([named_counts, zero_counts])


def profile_columns(raw_tables: RawTables) -> DataFrame:
    """Compute statistics for every raw column. Values are counted first, so each distinct value is evaluated once."""
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    counts = union_with_table_name(
        {table: _value_counts(df) for table, df in raw_tables.items()}
    )
    return counts.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("row_count"),
        count_rows_where(is_missing(value)).alias("missing_count"),
        count_rows_where(strip(value) != value).alias("padded_count"),
        count_rows_where(cut(value).isNotNull()).alias("number_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
    )


def _consecutive_id_ranges(raw_tables: RawTables) -> DataFrame:
    """Return ranges (first_id, last_id) of consecutive ids. Ids are packed into 64-bit bitmaps before the shuffle."""
    ids = with_columns_once(
        union_with_table_name(
            {table: df.select("id") for table, df in raw_tables.items()}
        ),
        id=cut("id"),
    )
    bitmaps = ids.filter("id IS NOT NULL").groupBy(
        "table_name", F.expr("id & ~63L AS base")
    )
    bitmaps = bitmaps.agg(F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT))) AS bits"))

    def find_set_bits(mask: str) -> Column:
        return F.filter(
            sequence(lit(0), lit(63)), lambda offset: getbit(F.expr(mask), offset) == 1
        )

    start_offsets = find_set_bits("bits & ~shiftleft(bits, 1)")
    end_offsets = find_set_bits("bits & ~shiftrightunsigned(bits, 1)")
    id_ranges = bitmaps.select(
        "table_name",
        "base",
        inline(arrays_zip(start_offsets, end_offsets)).alias("first", "last"),
    )
    return id_ranges.selectExpr(
        "table_name", "base + first AS first_id", "base + last AS last_id"
    )


def find_id_gaps(raw_tables: RawTables) -> DataFrame:
    """Return the ranges of missing ids in each table, plus an open-ended range starting after its maximum id."""
    id_ranges = with_global_position(
        _consecutive_id_ranges(raw_tables), "table_name", "first_id"
    )
    gaps = (
        with_previous_row(id_ranges, "table_name", "last_id")
        .filter("previous.table_name = table_name AND first_id > previous.last_id + 1")
        .selectExpr(
            "table_name", "previous.last_id + 1 AS gap_start", "first_id - 1 AS gap_end"
        )
    )
    last_ids = {
        table: id_ranges.filter(col("table_name") == table).select("last_id")
        for table in raw_tables
    }
    next_id = coalesce(F.max("last_id"), lit(0)) + 1
    return union_by_name(
        [
            gaps,
            union_with_table_name(last_ids, padded=True)
            .groupBy("table_name")
            .agg(next_id.alias("gap_start")),
        ]
    )


def catalog_mart_mismatches(raw_tables: RawTables) -> DataFrame:
    """Return loaded movies whose rating count or floored mean differs between the catalog and the loaded ratings."""
    cleaned = clean_lake(raw_tables)
    mart_totals = join_rating_totals(
        cleaned["movies"].loaded("line_no"),
        "movie_id",
        cleaned["ratings"].loaded(),
        "left",
    )
    catalog = movie_catalog(raw_tables["movies"], raw_tables["ratings"]).select(
        "line_no", "avg_rating", "ratings_count"
    )
    floored_avg = coalesce(
        floor_div(col("score_sum"), col("scored")).cast("string"), lit(NO_RATING)
    )
    mart_count = coalesce("total_ratings", lit(0))
    comparison = mart_totals.join(catalog, "line_no").select(
        "id",
        col("avg_rating").alias("catalog_avg"),
        col("ratings_count").alias("catalog_count"),
        avg_score().alias("mart_avg"),
        mart_count.alias("mart_count"),
        (col("ratings_count") != mart_count).alias("count_differs"),
        (col("avg_rating") != floored_avg).alias("avg_differs"),
    )
    return comparison.filter("count_differs OR avg_differs")
