"""Read, write and parse file drops: many small incoming CSV files, each with its own header.

A drops table has one row per file: (file_id, entity, csv_text). `csv_text` is NULL for a file
that was never delivered. On disk, a drop is stored as `<entity>-<file_id>.csv`.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    get,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    shiftright,
    size,
    transform,
    try_element_at,
    unhex,
    when,
)

from reelmart.functions.csv_text import is_blank, split_fields, split_records
from reelmart.functions.text import normalize_names, or_empty, trim, unless_missing
from reelmart.operators.frames import with_columns_once
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import number_rows_across_runs
from reelmart.schemas import COLUMNS, TABLES
from reelmart.sources.files import Folder
from reelmart.sources.scratch import materialize

STAGING_COLUMNS = list(
    dict.fromkeys(column for table in TABLES for column in COLUMNS[table])
)
ORIGIN_COLUMN = "_drop"
# Spark checks and lists each input path separately, so above this many files the parent directory is read instead.
MAX_NAMED_FILES = 32

_FILE_NAME_PATTERN = r"^(.+?)-(-?[0-9]+)\.csv$"


def files_to_drops(files: DataFrame) -> DataFrame:
    """Convert a batch or streaming whole-text scan to a drops table, ignoring files that do not match the name pattern."""
    file_name = col("_metadata.file_name")
    return files.filter(file_name.rlike(_FILE_NAME_PATTERN)).select(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
        .try_cast("long")
        .alias("file_id"),
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("entity"),
        col("value").alias("csv_text"),
    )


def read_drops(spark: SparkSession, folder: str) -> DataFrame:
    return files_to_drops(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    )


def write_drops(drops: DataFrame, folder_uri: str) -> int:
    """Write each drop with non-NULL text to a file under `folder_uri` and return the file count.

    Spark's writers cannot set file names, so each task writes its files through the Arrow filesystem API.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = arrow_fs.FileSystem.from_uri(
            folder_uri.replace("s3a://", "s3://")
        )
        filesystem.create_dir(folder)
        for batch in batches:
            for drop in batch.to_pylist():
                with filesystem.open_output_stream(
                    f"{folder}/{drop['entity']}-{drop['file_id']}.csv"
                ) as file:
                    file.write(drop["csv_text"].encode())
            yield batch.select(["file_id"])

    return (
        drops.filter("csv_text IS NOT NULL")
        .mapInArrow(write_partition, "file_id bigint")
        .count()
    )


def _with_header(drops: DataFrame) -> DataFrame:
    """Add columns for the `header` fields and the data `records`, skipping blank records."""
    non_blank_records = F.filter(
        split_records("csv_text"), lambda record: ~is_blank(record)
    )
    parsed_files = with_columns_once(drops, filled=non_blank_records)
    data_records = F.slice("filled", 2, size("filled"))
    return parsed_files.withColumns(
        {"header": split_fields(get("filled", 0)), "records": data_records}
    ).drop("filled")


def _explode_records(files: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Explode `records` into one row per record, with a 1-based `record_no` and the parsed `fields`.

    Records are repartitioned before parsing, so that a very large file does not cause a straggler task.
    """
    projected_files = files.select("file_id", *passthrough_columns, "records")
    records = projected_files.select(
        "*", posexplode("records").alias("index", "record")
    ).drop("records")
    records = records.withColumn("record_no", col("index").cast("long") + 1)
    repartitioned_records = records.repartition("file_id", shiftright("record_no", 10))
    return with_columns_once(repartitioned_records, fields=split_fields("record")).drop(
        "index", "record"
    )


def _entity_columns() -> Column:
    columns_by_entity = create_map(
        *(lit(part) for table in TABLES for part in (table, COLUMNS[table]))
    )
    return coalesce(try_element_at(columns_by_entity, "entity"), array())


def normalize_columns(drops: DataFrame) -> DataFrame:
    """Return each header field with its normalised name and whether a load would use it."""
    files = (
        _with_header(drops)
        .filter("header IS NOT NULL")
        .select("file_id", "entity", "header")
    )
    normalized_headers = files.withColumn("names", normalize_names("header"))
    fields = normalized_headers.select("*", posexplode("names").alias("index", "name"))
    position = col("index") + 1
    is_first_occurrence = array_position("names", col("name")) == position
    return fields.select(
        "file_id",
        position.alias("position"),
        or_empty(get("header", "index")).alias("raw_name"),
        "name",
        (is_first_occurrence & array_contains(_entity_columns(), col("name"))).alias(
            "used"
        ),
    )


def scan_csv(
    drops: DataFrame, parse_field: Callable[[Column], Column] = unless_missing
) -> DataFrame:
    """Parse all files into one staging table, matching columns by normalised name. Missing values default to NULL."""
    files = _with_header(drops.filter(col("entity").isin(*TABLES))).filter(
        size("records") > 0
    )
    files = files.withColumns(
        {"names": normalize_names("header"), "wanted": _entity_columns()}
    )
    field_indices = transform(
        lit(STAGING_COLUMNS),
        lambda name: when(
            array_contains("wanted", name),
            array_position("names", name).cast("int") - 1,
        ),
    )
    records = _explode_records(
        files, "entity", field_indices.alias("places"), size("header").alias("width")
    )
    values = (
        parse_field(get("fields", get("places", index))).alias(name)
        for index, name in enumerate(STAGING_COLUMNS)
    )
    has_extra_fields = size("fields") > col("width")
    return records.select(
        "file_id", "record_no", "entity", *values, has_extra_fields.alias("surplus")
    )


def _read_selected_drops(
    folder: Folder, paths: Sequence[str], file_ids: Sequence[int]
) -> DataFrame:
    """Read only the specified drops from a directory, using an isolated session."""
    files = folder.small_files(
        paths if len(paths) <= MAX_NAMED_FILES else [folder.location]
    )
    selected_ids = files.sparkSession.createDataFrame(
        pa.table({"file_id": pa.array(file_ids, pa.int64())})
    )
    return files_to_drops(
        files.withColumn("value", col("content").cast("string"))
    ).join(selected_ids, "file_id", "left_semi")


def to_lake_rows(
    spark: SparkSession, paths: Sequence[str], table: str, first_line_no: int
) -> DataFrame:
    """Read drops from one table's directory as lake rows in delivery order, with the file id in `ORIGIN_COLUMN`."""
    pattern = re.compile(rf".*/{table}-(0|-?[1-9][0-9]*)\.csv")
    if invalid_paths := [path for path in paths if not pattern.fullmatch(path)]:
        raise ValueError(f"{invalid_paths[0]} is not named {table}-<number>.csv")
    folder = Folder(spark, paths[0].rpartition("/")[0])
    file_ids = [int(pattern.fullmatch(path)[1]) for path in paths]
    records = scan_csv(_read_selected_drops(folder, paths, file_ids), or_empty)
    materialized_records = materialize(
        records.select("file_id", "record_no", *COLUMNS[table]), into=spark
    )
    numbered_records = number_rows_across_runs(
        materialized_records, ["file_id"], "record_no", "line_no", first_line_no
    )
    return numbered_records.select(
        "line_no", *COLUMNS[table], col("file_id").cast("string").alias(ORIGIN_COLUMN)
    )


def scan_csv_raw(drops: DataFrame) -> DataFrame:
    """Return one row per CSV cell with its header name and trimmed string value, without applying a schema."""
    files = _with_header(drops)
    records = _explode_records(files, transform("header", trim).alias("names"))
    cells = records.select("*", posexplode("names").alias("index", "column_name"))
    return cells.select(
        "file_id",
        "record_no",
        (col("index") + 1).alias("position"),
        "column_name",
        trim(get("fields", "index")).alias("value"),
    )


def parse_positional_records(drops: DataFrame) -> DataFrame:
    """Parse drops into (file_id, entity, record_no, fields), skipping each file's first record but keeping blank ones."""
    parsed_files = with_columns_once(drops, records=split_records("csv_text"))
    return _explode_records(
        parsed_files.withColumn("records", F.slice("records", 2, size("records"))),
        "entity",
    )


def build_file_inventory(drops: DataFrame) -> DataFrame:
    """Report each file's state, its counts of records with too few or too many fields, and any earlier file it duplicates.

    Duplicates are detected by SHA-256 hash, so file contents are never shuffled.
    """
    state = (
        when(col("csv_text").isNull(), "absent")
        .when(col("header").isNull(), "empty")
        .when(size("records") == 0, "header_only")
        .otherwise("data")
    )
    field_counts = coalesce(
        transform("records", lambda record: size(split_fields(record))), array()
    )
    digest = unhex(sha2("csv_text", 256)).alias("digest")
    files = with_columns_once(
        _with_header(drops), state=state, widths=field_counts, width=size("header")
    ).select(
        "file_id",
        "entity",
        "state",
        size("widths").cast("long").alias("records"),
        size(F.filter("widths", lambda field_count: field_count < col("width")))
        .cast("long")
        .alias("short_records"),
        size(F.filter("widths", lambda field_count: field_count > col("width")))
        .cast("long")
        .alias("long_records"),
        digest,
    )
    digest_stats = drops.groupBy("entity", digest).agg(
        F.min("file_id").alias("original"), count("*").alias("sent")
    )
    matched = lookup_join(
        files,
        digest_stats.filter("sent > 1"),
        ["entity", "digest"],
        "left",
        spread_by="file_id",
    )
    is_duplicate = (col("state") == "data") & (col("original") < col("file_id"))
    return matched.select(
        *files.drop("digest").columns,
        when(is_duplicate, col("original")).alias("copy_of"),
    )
