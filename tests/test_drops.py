"""Test CSV file ingestion against a character-by-character reference parser."""

import re

from reelmart.plans.etl import bulk
from reelmart.plans.listings import queries
from reelmart.sources.dataset import read_table, create_working_warehouse
from reelmart.sources.drops import read_drops, write_drops
from reelmart.streaming.queries import stream_rating_files
from tests import by_hand
from tests.support import assert_same_rows, read_table_rows


def _parse_files(dataset):
    for file_id, entity, text in read_table_rows(dataset, "csv_drops"):
        header, *records = by_hand.parse_csv_records(text) or [[]]
        yield file_id, entity, text, header, records


def test_scan_csv(spark, dataset):
    result = queries.scan_csv(spark, dataset)
    columns = [
        "id",
        "title",
        "genre",
        "year",
        "name",
        "age",
        "country",
        "user_id",
        "movie_id",
        "score",
    ]
    assert result.columns == ["file_id", "record_no", "entity", *columns, "surplus"]
    staged = by_hand.read_staged_records(dataset)
    assert_same_rows(
        result,
        [
            (*metadata, *map(values.get, columns), surplus)
            for *metadata, values, surplus in staged
        ],
    )


def test_scan_csv_raw(spark, dataset):
    expected = [
        (file_id, record_no, position, by_hand.trim(name), by_hand.trim(value))
        for file_id, _, _, header, records in _parse_files(dataset)
        for record_no, fields in enumerate(records, 1)
        for position, (name, value) in enumerate(
            zip(header, fields + [""] * len(header)), 1
        )
    ]
    assert_same_rows(queries.scan_csv_raw(spark, dataset), expected)


def test_normalize_columns(spark, dataset):
    expected = []
    for file_id, entity, _, header, _ in _parse_files(dataset):
        columns = [by_hand.column_name(field) for field in header]
        for index, name in enumerate(columns):
            is_used = (
                name in by_hand.COLUMNS.get(entity, []) and name not in columns[:index]
            )
            expected.append((file_id, index + 1, header[index] or "", name, is_used))
    assert_same_rows(queries.normalize_columns(spark, dataset), expected)


def test_lake_file_inventory(spark, dataset):
    expected, first_file_ids = [], {}
    for file_id, entity, text, header, records in _parse_files(dataset):
        state = (
            "absent"
            if text is None
            else "data" if records else "header_only" if header else "empty"
        )
        num_short = sum(len(fields) < len(header) for fields in records)
        num_long = sum(len(fields) > len(header) for fields in records)
        expected.append(
            (
                file_id,
                entity,
                state,
                len(records),
                num_short,
                num_long,
                first_file_ids.get((entity, text)),
            )
        )
        if records:
            first_file_ids.setdefault((entity, text), file_id)
    assert_same_rows(queries.lake_file_inventory(spark, dataset), expected)


def test_stream_rating_files(spark, dataset):
    expected = []
    for file_id, record_no, entity, values, surplus in by_hand.read_staged_records(
        dataset
    ):
        numbers = [by_hand.cut(values.get(name)) for name in by_hand.COLUMNS["ratings"]]
        if (
            entity == "ratings"
            and not surplus
            and None not in numbers
            and 1 <= numbers[3] <= 5
        ):
            expected.append((file_id, record_no, *numbers))
    assert_same_rows(stream_rating_files(spark, dataset), expected)


def test_drops_round_trip_through_files(spark, awkward, tmp_path):
    drops = read_table(spark, awkward, "csv_drops")
    write_drops(drops, (tmp_path / "drop box").as_uri())
    assert_same_rows(
        read_drops(spark, str(tmp_path / "drop box")), drops.filter("csv_text != ''")
    )


def _parse_field(name, text):
    """Parse a field using the bulk load's rules. Return Ellipsis for a malformed or out-of-range integer."""
    bits = (
        64 if name.endswith("id") else 32 if name in ("year", "age", "score") else None
    )
    if text is None or bits is None:
        return text
    is_valid = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII) and -(
        2 ** (bits - 1)
    ) <= int(text) < 2 ** (bits - 1)
    return int(text) if is_valid else ...


def _reference_bulk_load(dataset):
    stored = {
        table: read_table_rows(dataset, f"dw_{table}") for table in by_hand.COLUMNS
    }
    outcomes = []
    for table, columns in by_hand.COLUMNS.items():
        seen_ids, user_ids, movie_ids = (
            {None, *(row[0] for row in stored[name])}
            for name in (table, "users", "movies")
        )
        for file_id, _, text in (
            drop for drop in read_table_rows(dataset, "csv_drops") if drop[1] == table
        ):
            records = by_hand.parse_csv_records(text, keep_blank=True)[1:]
            rows = [
                (
                    tuple(map(_parse_field, columns, fields))
                    if len(fields) == 4
                    else (...,) * 4
                )
                for fields in records
            ]
            invalid = []
            for record_no, row in enumerate(rows, 1):
                is_valid_rating = (
                    row[1] in user_ids
                    and row[2] in movie_ids
                    and row[3] in (None, 1, 2, 3, 4, 5)
                )
                if (
                    ... in row
                    or row[0] in seen_ids
                    or not (
                        is_valid_rating if table == "ratings" else row[1] is not None
                    )
                ):
                    invalid.append(record_no)
                seen_ids.add(row[0])
            stored[table] += [] if invalid else rows
            outcomes.append(
                (
                    file_id,
                    table,
                    len(rows),
                    len(invalid),
                    min(invalid, default=None),
                    text is not None and not invalid,
                )
            )
    return outcomes, stored


def test_bulk_load_stores_only_valid_files(spark, dataset):
    outcomes, stored = _reference_bulk_load(dataset)
    warehouse = create_working_warehouse(spark, dataset)
    assert_same_rows(
        bulk.bulk_load(read_table(spark, dataset, "csv_drops"), warehouse), outcomes
    )
    for table, rows in stored.items():
        assert_same_rows(warehouse.table(table), rows)
