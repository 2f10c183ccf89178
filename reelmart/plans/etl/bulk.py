"""Bulk load files into the warehouse by column position, without cleaning. Each file loads atomically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from reelmart.functions.ratings import in_score_range, or_zero
from reelmart.operators.constraints import is_orphan, with_foreign_key_flags
from reelmart.operators.frames import union_by_name
from reelmart.operators.joins import KeySample, lookup_join, prefilter_by_keys
from reelmart.schemas import (
    FOREIGN_KEYS,
    REQUIRED_TEXT_COLUMNS,
    TABLES,
    WAREHOUSE_SCHEMAS,
)
from reelmart.session import run_concurrently
from reelmart.sources.csv_files import read_by_position
from reelmart.sources.drops import parse_positional_records
from reelmart.sources.lake import Lake
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Load, Warehouse

# Database-style integer syntax: an optional sign and digits, with optional surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return raw_value
    return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(field.dataType))


def _read_records(table: str, records: DataFrame) -> DataFrame:
    """Cast a table's records to its schema and flag those that fail row-level validation as `bad`."""
    schema = WAREHOUSE_SCHEMAS[table]
    field_count_matches = size("fields") == len(schema)
    raw_values = {
        field.name: when(field_count_matches, get("fields", index))
        for index, field in enumerate(schema)
    }
    typed_values = {
        name: _cast_field(raw_value, schema[name])
        for name, raw_value in raw_values.items()
    }
    is_invalid = col("id").isNull()
    for name, raw_value in raw_values.items():
        is_invalid |= raw_value.isNotNull() & col(name).isNull()
    is_invalid |= (
        col(REQUIRED_TEXT_COLUMNS[table]).isNull()
        if table in REQUIRED_TEXT_COLUMNS
        else ~in_score_range("score")
    )
    parsed = records.filter(col("entity") == table).withColumns(typed_values)
    return parsed.select(
        "file_id",
        struct("file_id", "record_no").alias("place"),
        *typed_values,
        is_invalid.alias("bad")
    )


def _reject_duplicate_ids(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Flag records as `bad` if their id is in the existing table or any earlier record, even from a failed file."""
    existing_ids = prefilter_by_keys(existing.select("id"), records, "id").withColumn(
        "stored", lit(True)
    )
    id_occurrences = union_by_name([records.select("id", "place"), existing_ids])
    id_stats = id_occurrences.groupBy("id").agg(
        F.min("place").alias("first_place"),
        F.max("stored").alias("stored"),
        count("id").alias("claims"),
    )
    joined = lookup_join(
        records, id_stats.filter("claims > 1"), "id", "left", spread_by="place"
    )
    is_duplicate = col("stored") | (col("place") > col("first_place"))
    return joined.withColumn("bad", col("bad") | is_duplicate).select(*records.columns)


def _load_table(table: str, records: DataFrame, load: Load) -> DataFrame:
    """Append a table's files that have no bad records, and return record counts for all of its files."""
    parsed = _read_records(table, records)
    validated = _reject_duplicate_ids(parsed, load.read(table))
    if table == "ratings":
        parents = {parent: load.read(parent) for parent in REQUIRED_TEXT_COLUMNS}
        validated = with_foreign_key_flags(
            validated, parents, "place", KeySample(parsed.select(*FOREIGN_KEYS))
        )
        validated = validated.withColumn("bad", col("bad") | is_orphan())
    validated = materialize(validated)
    failed_files = validated.filter("bad").select("file_id").distinct()
    load.append(
        table,
        lookup_join(validated, failed_files, "file_id", "left_anti", spread_by="place"),
    )
    return validated.groupBy("file_id").agg(
        count("*").alias("records"),
        count_if("bad").alias("bad_records"),
        F.min(when(col("bad"), col("place.record_no"))).alias("first_bad_record"),
    )


def _load(files: DataFrame, records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load `records` (file_id, entity, record_no, fields) and report on `files` (file_id, entity, came)."""
    warehouse.create()
    load = Load(warehouse)
    counts = run_concurrently(
        warehouse.spark,
        REQUIRED_TEXT_COLUMNS,
        lambda table: _load_table(table, records, load),
    )
    counts["ratings"] = _load_table("ratings", records, load)
    load.publish(TABLES)
    return files.join(union_by_name(counts.values()), "file_id", "left").select(
        "file_id",
        "entity",
        or_zero("records"),
        or_zero("bad_records"),
        "first_bad_record",
        (col("came") & col("first_bad_record").isNull()).alias("loaded"),
    )


def bulk_load(drops: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append file drops, loading movies and users before ratings. Returns one status row per file."""
    drops = drops.filter(col("entity").isin(*TABLES))
    files = drops.select("file_id", "entity", col("csv_text").isNotNull().alias("came"))
    return _load(
        files,
        materialize(parse_positional_records(drops), split_by="entity"),
        warehouse,
    )


def bulk_load_lake(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Append a lake's three delivered files, which may be of any size, using the same rules as `bulk_load`."""
    spark = lake.spark
    records = union_by_name(
        read_by_position(spark, lake.delivered_path(table)).withColumns(
            {"file_id": lit(file_id).cast("long"), "entity": lit(table)}
        )
        for file_id, table in enumerate(TABLES, start=1)
    )
    files = spark.range(1, len(TABLES) + 1, numPartitions=1).select(
        col("id").alias("file_id"),
        element_at(lit(list(TABLES)), col("id").cast("int")).alias("entity"),
        lit(True).alias("came"),
    )
    return _load(files, records, warehouse)
