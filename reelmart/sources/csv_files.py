"""Read and write large CSV files with Spark's built-in CSV data source."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.functions.csv_text import has_unclosed_quote, is_blank, split_fields
from reelmart.functions.text import normalize_name
from reelmart.operators.frames import quoted, union_by_name, with_columns_once
from reelmart.operators.joins import lookup_join
from reelmart.operators.ordering import (
    with_global_position,
    number_rows_across_runs,
    with_running_max,
    with_running_sum,
)
from reelmart.session import run_concurrently
from reelmart.sources.files import FileInfo, Folder, create_writer
from reelmart.sources.scratch import materialize, with_row_keys

# Embedded quotes are escaped by doubling; nothing else is escaped or trimmed.
DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Limit output file size, because a file with multiline records is read by a single task.
RECORDS_PER_FILE = 2_000_000

_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_SPLIT = ["_file", "_offset"]


def write_csv(df: DataFrame, location: str, compressed: bool = False) -> None:
    """Write a DataFrame as CSV with a header. NULL and '' are both written as an empty field."""
    options = {
        **DIALECT,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }
    create_writer(df).options(**options, **(_GZIP if compressed else {})).csv(location)


def column_names(header: Sequence[str]) -> list[str]:
    """Normalise header names, adding a position suffix to duplicates after the first occurrence."""
    names = [normalize_name(field) for field in header]
    return [
        (
            name
            if name and name not in names[:index]
            else f"{name or 'column'}_{index + 1}"
        )
        for index, name in enumerate(names)
    ]


def require_columns(path: str, names: Sequence[str], required: Sequence[str]) -> None:
    if missing_columns := [column for column in required if column not in names]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")


def read_header_columns(
    folder: Folder, file: FileInfo, required: Sequence[str]
) -> tuple[str, ...]:
    """Read a file's column names (none for an empty file) and validate that the required ones are present."""
    names = column_names(next(csv.reader([folder.first_line(file.path)]), []))
    require_columns(file.path, names, required)
    return tuple(names)


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def read_written(
    spark: SparkSession, locations: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Read `write_csv` output as string columns, casting the stored `line_no` to long."""
    reader = spark.read.options(**DIALECT, multiLine="true", lineSep="\n")
    df = reader.schema(text_schema(names)).csv(list(locations))
    return df.withColumn("line_no", col("line_no").cast("long"))


def _local_path(location: str) -> str:
    return urlsplit(location, allow_fragments=False).path


def _find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the files in which a quoted field spans multiple lines. Only these are unsplittable."""
    multiline_files = (
        spark.read.text(list(paths))
        .filter(has_unclosed_quote("value"))
        .select("_metadata.file_path")
        .distinct()
    )
    multiline_paths = {
        unquote(_local_path(uri)) for (uri,) in multiline_files.collect()
    }
    return {path for path in paths if _local_path(path) in multiline_paths}


def _with_split_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_offset": col("_metadata.file_block_start"),
        }
    )


def _read_records(
    spark: SparkSession,
    paths: Sequence[str],
    names: Sequence[str],
    whole: bool,
    strict: bool,
) -> DataFrame:
    """Read non-blank records. Spark's corrupt record column captures those whose field count differs from the header."""
    reader = spark.read.options(
        **DIALECT, multiLine=whole, columnNameOfCorruptRecord="_ragged"
    )
    df = _with_split_metadata(
        reader.schema(text_schema([*names, "_ragged"])).csv(list(paths))
    )
    corrupt_record = regexp_replace("_ragged", r"\A[\r\n]++", "")
    # Reference every column to prevent column pruning: Spark checks the field count only when it reads all fields.
    is_blank_record = corrupt_record.isNotNull() & is_blank(
        concat_ws("", corrupt_record, *map(quoted, names))
    )
    has_no_extra_fields = corrupt_record.isNull() | (
        size(split_fields(corrupt_record)) <= len(names)
    )
    field_count_check = assert_true(
        has_no_extra_fields,
        concat(lit("a record has more fields than the header in "), "_file"),
    )
    return df.filter(
        ~is_blank_record & field_count_check.isNull() if strict else ~is_blank_record
    ).drop("_ragged", "line_no")


def read_delivered(
    folder: Folder,
    files: Sequence[FileInfo],
    required: Sequence[str],
    fail_on_extra_fields: bool,
    first_line_no: int,
) -> list[DataFrame]:
    """Read external files, each with its own header, into one DataFrame; return an empty list if all are empty.

    `line_no` numbers records. Short records are padded, and extra fields are dropped unless `fail_on_extra_fields` is set.
    """
    headers = run_concurrently(
        folder.spark, files, lambda file: read_header_columns(folder, file, required)
    )
    columns_by_path = {file.path: names for file, names in headers.items() if names}
    if not columns_by_path:
        return []
    multiline_paths = _find_multiline_files(folder.spark, columns_by_path)
    paths_by_format = defaultdict(list)
    for path, names in columns_by_path.items():
        paths_by_format[names, path in multiline_paths].append(path)
    scans = (
        _read_records(folder.spark, paths, names, is_multiline, fail_on_extra_fields)
        for (names, is_multiline), paths in paths_by_format.items()
    )
    keyed_records = with_row_keys(union_by_name(scans), "_row")
    return [
        number_rows_across_runs(
            keyed_records, _SPLIT, "_row", "line_no", first_line_no
        ).drop(*_SPLIT, "_row")
    ]


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines (line_no, value) of records with quoted line breaks, and number the records from 0.

    Each line either resets the quote state (to inside or outside quotes), preserves it or toggles it. The state after
    a line therefore follows from the last reset and the toggles since, computed with a running max and a running sum.
    """
    open_if_unquoted = has_unclosed_quote("value")
    open_if_quoted = has_unclosed_quote(concat(lit('"'), "value"))
    with_toggle_count = with_running_sum(
        with_global_position(lines, "line_no"),
        "flips",
        (open_if_unquoted & ~open_if_quoted).cast("long"),
    )
    reset_marker = (
        2 * col("line_no") + (col("flips") + open_if_unquoted.cast("long")) % 2
    )
    with_last_reset = with_running_max(
        with_toggle_count,
        "settled",
        when(open_if_unquoted == open_if_quoted, reset_marker),
        0,
    )
    ends_record = 1 - (col("settled") + col("flips")) % 2
    records = with_running_sum(with_last_reset, "closed", ends_record).groupBy(
        (col("closed") - ends_record).alias("record"), "_file"
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    return records.agg(array_join(sorted_lines["value"], "\n")).toDF(
        "line_no", "_file", "value"
    )


def read_by_position(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a file or directory as (record_no, fields), skipping each file's header.

    Blank records are included, and unquoted empty fields are NULL. Files are splittable regardless of quoting.
    """
    keyed_lines = with_row_keys(
        _with_split_metadata(spark.read.text(path, lineSep="\n")), "_row"
    )
    records = number_rows_across_runs(keyed_lines, _SPLIT, "_row", "line_no", 0).select(
        "line_no", "_file", "value"
    )
    if not keyed_lines.filter(has_unclosed_quote("value")).isEmpty():
        records = materialize(_merge_multiline_records(records))
    headers = with_global_position(
        records.groupBy("_file").agg(F.min("line_no").alias("header")), "_file"
    )
    data_records = lookup_join(records, headers, "_file", spread_by="line_no").filter(
        "line_no > header"
    )
    fields = split_fields(regexp_replace("value", r"\r\z", ""))
    return with_columns_once(data_records, fields=fields).selectExpr(
        "line_no + 1 - position AS record_no", "fields"
    )
