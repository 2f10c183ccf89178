"""Test that batch ingestion produces the same responses and lake rows as processing requests sequentially."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.plans.ingest import decode, jobs, queries, replay
from reelmart.schemas import COLUMNS
from reelmart.sources.dataset import (
    read_table,
    read_request_tables,
    create_working_lake,
)
from reelmart.sources.lake import Lake
from tests.by_hand import (
    MISSING_VALUES,
    SequentialRequestHandler,
    cut,
    decode_body,
    read_staged_records,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows, write_dataset

REQUEST_KINDS = ("movie", "user", "rating")


def _process_sequentially(dataset, *kinds):
    handler = SequentialRequestHandler(dataset)
    queue = [
        (row[0], REQUEST_KINDS.index(kind), row[2:])
        for kind in kinds
        for row in read_table_rows(dataset, f"{kind}_requests")
    ]
    responses = [
        (REQUEST_KINDS[kind], seq, *getattr(handler, REQUEST_KINDS[kind])(*fields))
        for seq, kind, fields in sorted(queue)
    ]
    return responses, handler.appended


def _assert_appended(lake, dataset, appended, *tables):
    for table in tables:
        rows = collect_rows(lake.read(table).orderBy("line_no").select(*COLUMNS[table]))
        assert rows[len(read_table_rows(dataset, f"lake_{table}")) :] == appended[table]


def test_add_users(spark, dataset):
    responses, appended = _process_sequentially(dataset, "user")
    lake = create_working_lake(spark, dataset, "users")
    result = jobs.add_users(read_table(spark, dataset, "user_requests"), lake)
    fields_by_seq = {
        row[0]: [value or "" for value in row[3:]]
        for row in read_table_rows(dataset, "user_requests")
    }
    expected = [
        (seq, status, reason, user_id, *([None] * 3 if reason else fields_by_seq[seq]))
        for _, seq, status, reason, user_id, _ in responses
    ]
    assert_same_rows(result, expected)
    _assert_appended(lake, dataset, appended, "users")


def test_explicit_id_advances_auto_increment(spark, tmp_path):
    requests = [
        (seq, None, user_id, "name")
        for seq, user_id in enumerate([None, "20", None, "21", "8", "15"])
    ]
    dataset = write_dataset(
        tmp_path, lake_users=[(2, "7", "name")], user_requests=requests
    )
    responses = queries.add_users(spark, dataset).orderBy("seq").select("status", "id")
    assert collect_rows(responses) == [
        (201, 8),
        (201, 20),
        (201, 21),
        (409, None),
        (409, None),
        (201, 15),
    ]


def test_replay_requests(spark, dataset):
    responses, appended = _process_sequentially(dataset, *REQUEST_KINDS)
    lake = create_working_lake(spark, dataset)
    assert_same_rows(
        jobs.replay_requests(read_request_tables(spark, dataset), lake), responses
    )
    _assert_appended(lake, dataset, appended, *COLUMNS)


def test_replay_handles_cascading_id_conflicts(spark, tmp_path):
    signups = [(2 * i, None, str(i), f"user {i}") for i in range(1, 4)]
    ratings = [(2 * i + 1, None, "1", f"user {i}", "5") for i in range(4)]
    dataset = write_dataset(
        tmp_path, lake_movies=[(2, "1")], user_requests=signups, rating_requests=ratings
    )
    responses, _ = _process_sequentially(dataset, *REQUEST_KINDS)
    assert [response[2] for response in responses if response[0] == "user"] == [409] * 3
    assert_same_rows(queries.replay_requests(spark, dataset), responses)


@pytest.mark.parametrize("seed", [2, 5])
def test_replay_resolves_name_conflicts_without_rescanning_other_requests(
    spark, tmp_path, monkeypatch, seed
):
    rng = Random(seed)
    results = []
    original_contest = replay._contest
    signups = [
        (2 * i, None, str(i + rng.randint(-2, 6)), f"user {i}") for i in range(3, 40)
    ]
    signups += [
        (2 * i + 1, None, None, f"user {i}")
        for i in [*rng.sample(range(40), 9), *range(50, 450)]
    ]
    ratings = [
        (2 * i, None, "1", f"user {i - rng.randint(-1, 3)}", "5") for i in range(44)
    ]
    dataset = write_dataset(
        tmp_path, lake_movies=[(2, "1")], user_requests=signups, rating_requests=ratings
    )
    monkeypatch.setattr(
        replay,
        "_contest",
        lambda *args: results.append(original_contest(*args)) or results[-1],
    )
    assert_same_rows(
        queries.replay_requests(spark, dataset),
        _process_sequentially(dataset, *REQUEST_KINDS)[0],
    )
    assert 10 < results[0].count() < 100


def _loaded_positions(rows_by_table):
    """Return the 1-based positions of the rows that a warehouse refresh loads, keyed by table."""
    loaded = {}
    for table, columns in COLUMNS.items():
        first_positions = {}
        for position, fields in enumerate(rows_by_table[table], 1):
            row = dict(zip(columns, fields))
            if table == "ratings":
                is_valid = None not in map(cut, fields) and 1 <= cut(row["score"]) <= 5
                meets_constraints = (
                    cut(row["user_id"]) in loaded["users"]
                    and cut(row["movie_id"]) in loaded["movies"]
                )
            else:
                value = row.get("year", row.get("age"))
                fits_int32 = value in MISSING_VALUES or (
                    cut(value) is not None and -(2**31) <= cut(value) < 2**31
                )
                is_valid = cut(row["id"]) is not None and fits_int32
                meets_constraints = fields[1] not in MISSING_VALUES
            if is_valid:
                first_positions.setdefault(
                    cut(row["id"]), meets_constraints and position
                )
        loaded[table] = {
            key: position for key, position in first_positions.items() if position
        }
    return {table: set(positions.values()) for table, positions in loaded.items()}


def test_absorb_late_deliveries(spark, dataset):
    handler = SequentialRequestHandler(dataset)
    requests = read_table_rows(dataset, "rating_requests")
    new_rows = []
    rows_by_table = {
        table: [row[1:5] for row in read_table_rows(dataset, f"lake_{table}")]
        for table in COLUMNS
    }

    def append_row(table, fields, *source):
        rows_by_table[table].append(fields)
        new_rows.append((table, len(rows_by_table[table]), *source, fields[0] or ""))

    def process_batch(batch):
        for seq, _, *fields in batch:
            handler.rating(*fields)
            for table in ("users", "ratings"):
                while handler.appended[table]:
                    append_row(table, handler.appended[table].pop(), "request", seq)

    process_batch(requests[: len(requests) // 2])
    for file_id, _, table, values, _ in read_staged_records(dataset, missing=[None]):
        append_row(table, tuple(map(values.get, COLUMNS[table])), "file", file_id)
    handler.see(rows_by_table)
    process_batch(requests[len(requests) // 2 :])
    loaded = _loaded_positions(rows_by_table)
    expected = [(*row, row[1] in loaded[row[0]]) for row in new_rows]
    assert_same_rows(queries.absorb_late_deliveries(spark, dataset), expected)


def test_replay_is_independent_of_batch_boundaries(spark, awkward):
    responses, appended = _process_sequentially(awkward, *REQUEST_KINDS)
    lake = create_working_lake(spark, awkward)
    requests = read_request_tables(spark, awkward)
    in_first_batch = col("seq") < responses[len(responses) // 2][1]
    first, second = (
        jobs.replay_requests(
            {table: df.filter(condition) for table, df in requests.items()}, lake
        )
        for condition in (in_first_batch, ~in_first_batch)
    )
    assert_same_rows(first.union(second), responses)
    _assert_appended(lake, awkward, appended, *COLUMNS)


def test_add_ratings_appends_ratings_and_their_new_users(spark, awkward):
    _, appended = _process_sequentially(awkward, "rating")
    lake = create_working_lake(spark, awkward)
    jobs.add_ratings(read_table(spark, awkward, "rating_requests"), lake)
    _assert_appended(lake, awkward, appended, *COLUMNS)


def test_ids_start_at_one_in_empty_lake(spark, awkward, tmp_path):
    lake = Lake(spark, str(tmp_path))
    accepted = jobs.add_movies(
        read_table(spark, awkward, "movie_requests"), lake
    ).filter("status = 201")
    assert accepted.agg(F.min("id")).first()[0] == 1
    stored = lake.read("movies").fillna("").withColumn("id", col("id").cast("long"))
    assert_same_rows(
        stored.select(*COLUMNS["movies"]), accepted.select(*COLUMNS["movies"])
    )


def test_decode_request_bodies(spark, dataset, tmp_path):
    bodies = read_table_rows(dataset, "request_bodies")
    decoded = {row[0]: decode_body(*row[2:]) for row in bodies}
    fields = "title genre year id name age country movieId user score".split()
    result = decode.decode_request_bodies(
        read_table(spark, dataset, "request_bodies"), str(tmp_path)
    )
    assert_same_rows(
        result,
        [
            (seq, status, *map(values.get, fields))
            for seq, (status, values) in decoded.items()
        ],
    )
    quarantined = spark.read.parquet(
        str(tmp_path / f"{decode.QUARANTINE_TABLE}.parquet")
    ).drop("status")
    assert_same_rows(quarantined, [row for row in bodies if decoded[row[0]][0] != "ok"])
    num_stored = sum(
        df.count() for df in read_request_tables(spark, str(tmp_path)).values()
    )
    assert num_stored + quarantined.count() == len(bodies)


def test_ingest_request_bodies(spark, dataset):
    handler = SequentialRequestHandler(dataset)
    expected = []
    for seq, _, route, content_type, body in read_table_rows(dataset, "request_bodies"):
        status, fields = decode_body(route, content_type, body)
        if status == "ok":
            kind = route.removeprefix("/api/").removesuffix("s")
            expected.append((kind, seq, *getattr(handler, kind)(*fields.values())))
        else:
            expected.append(
                (
                    None,
                    seq,
                    404 if status == "unknown_route" else 400,
                    status,
                    None,
                    None,
                )
            )
    assert_same_rows(queries.ingest_request_bodies(spark, dataset), expected)
