import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelmart.plans.etl.cleaning import clean_movies
from reelmart.plans.ingest.jobs import add_movies
from reelmart.plans.listings.catalog import movie_catalog
from reelmart.schemas import DATASET_SCHEMAS
from reelmart.session import overridden
from reelmart.sources.csv_files import read_by_position
from reelmart.sources.files import Folder
from reelmart.sources.lake import DeliveryChanged, Lake, Marks
from tests.awkward import EDGE_CASE_TEXTS
from tests.by_hand import parse_csv_records
from tests.support import assert_same_rows, create_df, collect_rows


def _lake(spark, root: Path, **files: str) -> Lake:
    for table, text in files.items():
        (root / f"{table}.csv").write_bytes(text.encode())
    return Lake(spark, str(root))


def _make_movie_df(spark, movie_id: int):
    schema = "position long, id long, title string, genre string, year string"
    return create_df(spark, schema, [(1, movie_id, "New", "Drama", "")])


def test_source_columns_are_mapped_by_header(spark, tmp_path):
    text = '\ufeff ID ,Year,Títle,GENRE,Note.1,id\r\n1,1999,"a, ""b""\nc",Drama,x,9\r\n\r\n \r\n2,2000\r\n'
    movies = _lake(spark, tmp_path, movies=text).read("movies")
    assert movies.columns == [
        "line_no",
        "id",
        "title",
        "genre",
        "year",
        "note.1",
        "id_6",
    ]
    expected = [
        (2, "1", 'a, "b"\nc', "Drama", "1999", "x", "9"),
        (3, "2", None, None, "2000", None, None),
    ]
    assert_same_rows(movies, expected)
    assert collect_rows(clean_movies(movies)) == [(1, 'a, "b"\nc', "Drama", 1999)]


def test_row_order_is_preserved_across_splits(spark, as_if_large, tmp_path):
    text = "id,title,genre,year\n" + "".join(
        f"{line % 50},line {line},,\n" for line in range(2, 5000)
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        movies = _lake(spark, tmp_path, movies=text).read("movies")
    assert len(movies.inputFiles()) > 10
    assert_same_rows(
        movies.select("line_no", "title"),
        [(line, f"line {line}") for line in range(2, 5000)],
    )


def test_only_multiline_csv_files_are_read_without_splitting(spark, tmp_path):
    folder = tmp_path / "a b" / "movies.csv"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(
        'id,title,genre,year\n1,a 12" record,"x ""y""",\n' + "2,plain,,\n" * 5000
    )
    (folder / "b 100%.csv").write_text('id,title,genre,year\n3,"two\nlines",,\n')
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        movies = Lake(spark, str(folder.parent)).read("movies")
    assert len(movies.inputFiles()) > 10
    expected = [
        (2, "1", 'a 12" record', 'x "y"', None),
        (5003, "3", "two\nlines", None, None),
    ]
    assert_same_rows(movies.filter("id != '2'"), expected)


@pytest.mark.parametrize("middle", ["", '"a\r\n\n"",b",c,"\n","d"\n'])
def test_read_by_position_keeps_blank_records(spark, as_if_large, tmp_path, middle):
    text = f'any,header\r\n1,"",,x\r\n\n{middle} \n' * 30
    (tmp_path / "file.csv").write_bytes(text.encode())
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records = read_by_position(spark, str(tmp_path / "file.csv"))
    assert_same_rows(
        records, enumerate(parse_csv_records(text, keep_blank=True)[1:], 1)
    )


def test_source_directory_is_read_as_one_table_in_filename_order(spark, tmp_path):
    (tmp_path / "films").mkdir()
    for name, text in {
        "a": "id,title,genre,year\n1,A,,\n",
        "b": "title,id,year,genre\nB,1,,\nC,2,,\n",
    }.items():
        (tmp_path / "films" / name).write_text(text)
    movies = Lake(spark, str(tmp_path), {"movies": "films"}).read("movies")
    assert_same_rows(
        movies.select("line_no", "id", "title"),
        [(2, "1", "A"), (3, "1", "B"), (4, "2", "C")],
    )


def test_reads_gzip_compressed_csv(spark, tmp_path):
    (tmp_path / "movies.csv.gz").write_bytes(
        gzip.compress(b"title,id,year,genre\nA,1,1999,Drama\n")
    )
    movies = Lake(spark, str(tmp_path), {"movies": "movies.csv.gz"}).read("movies")
    assert collect_rows(movies) == [(2, "1", "A", "Drama", "1999")]


@pytest.mark.parametrize(
    "files", [{}, {"movies": ""}, {"movies": "id,title,genre,year\n"}]
)
def test_missing_empty_and_header_only_files_are_empty_tables(spark, tmp_path, files):
    lake = _lake(spark, tmp_path, **files)
    assert movie_catalog(
        lake.read_or_empty("movies"), lake.read_or_empty("ratings")
    ).isEmpty()
    assert lake.marks("movies") == Marks(last_line=0, top_id=0)


@pytest.mark.parametrize("surplus", ["surplus", ",lost"])
def test_read_rejects_missing_or_malformed_input(spark, tmp_path, surplus):
    lake = _lake(
        spark,
        tmp_path,
        movies="id,title\n1,A\n",
        users=f"id,name,age,country\n1,A,20,B,{surplus}\n",
    )
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path / "nowhere")).read_or_empty("movies")
    with pytest.raises(FileNotFoundError):
        lake.read("ratings")
    with pytest.raises(ValueError, match="genre"):
        lake.read("movies")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="more fields than the header"
    ):
        lake.read("users")
    assert collect_rows(lake.read_or_empty("users")) == [(2, "1", "A", "20", "B")]


def test_special_characters_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, None, '"', '""', '\0"', "\r\n", "#", "x" * 100_000]
    texts += [f"{chr(code)}a{chr(code)}" for code in range(256)]
    rows = [(line, text, text, text, text) for line, text in enumerate(texts)]
    lake = Lake.holding(
        spark,
        str(tmp_path),
        {"movies": create_df(spark, DATASET_SCHEMAS["lake_movies"], rows)},
    )
    assert_same_rows(
        lake.read("movies"),
        [(line, *[text or None] * 4) for line, text in enumerate(texts)],
    )


def test_appends_follow_source_rows_and_are_idempotent(spark, tmp_path):
    lake = _lake(spark, tmp_path, movies="id,title,genre,year\n7.5,Old,,\nx,Odd,,\n")
    initial_marks = lake.marks("movies")
    assert initial_marks == Marks(last_line=3, top_id=7)
    for _ in range(2):
        lake.append("movies", _make_movie_df(spark, 8), initial_marks, token="first")
    with pytest.raises(FileExistsError):
        lake.append(
            "movies", _make_movie_df(spark, 8), initial_marks, token="second writer"
        )
    lake.append("movies", _make_movie_df(spark, 9), lake.marks("movies"))
    assert_same_rows(
        lake.read("movies").select("line_no", "id"),
        [(2, "7.5"), (3, "x"), (4, "8"), (5, "9")],
    )
    assert lake.marks("movies") == Marks.of(lake.read("movies"))


def test_overwrite_replaces_all_rows_even_when_source_is_target(spark, tmp_path):
    lake = _lake(spark, tmp_path, movies="id,title,genre,year\n1,Old,,\n")
    lake.append("movies", _make_movie_df(spark, 2), lake.marks("movies"))
    expected = collect_rows(lake.read("movies"))
    for _ in range(2):
        lake.overwrite("movies", lake.read("movies"))
        assert_same_rows(lake.read("movies"), expected)
    lake.overwrite("movies", create_df(spark, DATASET_SCHEMAS["lake_movies"], []))
    assert lake.read("movies").isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    lake = Lake.holding(
        spark,
        str(tmp_path),
        {"movies": create_df(spark, DATASET_SCHEMAS["lake_movies"], [(2, "1", "Old")])},
    )
    failing_df = (
        _make_movie_df(spark, 2)
        .repartition(2)
        .withColumn("title", raise_error("disk full").cast("string"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        lake.overwrite("movies", failing_df.withColumnRenamed("position", "line_no"))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        lake.append("movies", failing_df, lake.marks("movies"))
    lake.append("movies", _make_movie_df(spark, 2), lake.marks("movies"))
    assert_same_rows(
        lake.read("movies").select("line_no", "title"), [(2, "Old"), (3, "New")]
    )


def _write_movies_csv(path: Path, *ids: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "id,title,genre,year\n"
        + "".join(f"{movie_id},Delivered,,\n" for movie_id in ids)
    )


def _add_movie_and_get_id(lake: Lake) -> int:
    return (
        add_movies(
            create_df(
                lake.spark,
                DATASET_SCHEMAS["movie_requests"],
                [(1, None, "Asked", "Drama")],
            ),
            lake,
        )
        .first()
        .id
    )


def _read_ids(lake: Lake) -> list[int]:
    line_numbers, ids = zip(
        *sorted(collect_rows(lake.read("movies").select("line_no", "id")))
    )
    assert line_numbers == tuple(range(2, len(line_numbers) + 2))
    return list(map(int, ids))


def test_late_arriving_files_are_appended_and_advance_next_id(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    _write_movies_csv(tmp_path / "movies.csv" / "b.csv", 1)
    assert _add_movie_and_get_id(lake) == 2
    _write_movies_csv(tmp_path / "movies.csv" / "a.csv", 3, 50)
    assert _read_ids(lake) == [1, 2, 3, 50] and _add_movie_and_get_id(lake) == 51
    lake.compact("movies")
    _write_movies_csv(tmp_path / "movies" / "drops" / "movies-10.csv", 70)
    _write_movies_csv(tmp_path / "movies" / "drops" / "movies-9.csv", 60)
    _write_movies_csv(tmp_path / "movies.csv" / "c.csv", 4)
    assert _add_movie_and_get_id(lake) == 71 and _read_ids(lake) == [
        1,
        2,
        3,
        50,
        51,
        4,
        60,
        70,
        71,
    ]


def test_new_and_modified_files_are_detected_after_overwrite(spark, tmp_path):
    lake = Lake.holding(
        spark,
        str(tmp_path),
        {"movies": create_df(spark, DATASET_SCHEMAS["lake_movies"], [(2, "1", "Old")])},
    )
    _write_movies_csv(tmp_path / "movies.csv", 8)
    assert lake.marks("movies") == Marks(last_line=3, top_id=8) and _read_ids(lake) == [
        1,
        8,
    ]
    _write_movies_csv(tmp_path / "movies.csv", 8, 9)
    for operation in (lake.read, lake.marks):
        with pytest.raises(DeliveryChanged):
            operation("movies")


def test_source_file_can_be_replaced_before_any_append(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for ids in ([5, 6], [1]):
        _write_movies_csv(tmp_path / "movies.csv", *ids)
        assert _read_ids(lake) == ids and lake.marks("movies").top_id == ids[-1]


def test_interrupted_compaction_preserves_rows_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    lake = _lake(spark, tmp_path, movies="id,title,genre,year\n9,Old,,\n")
    for movie_id in (2, 3):
        lake.append("movies", _make_movie_df(spark, movie_id), lake.marks("movies"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "write_numbered_note")
        lake.compact("movies")
    for _ in range(2):
        assert _read_ids(lake) == [9, 2, 3]
        lake.compact("movies")
    assert len(lake.read("movies").inputFiles()) == 1 and lake.marks("movies") == Marks(
        last_line=4, top_id=9
    )


def test_many_files_are_ingested_once_without_per_file_jvm_calls(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "a b"))
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command[0])
        return original_send(command, *args, **kwargs)

    def ingest_and_count_jvm_calls(ids: range) -> int:
        for movie_id in ids:
            _write_movies_csv(
                tmp_path / "a b" / "movies" / "drops" / f"movies-{movie_id}.csv",
                movie_id,
            )
        calls.clear()
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", spy_send_command)
            lake.marks("movies")
        return calls.count("c")

    baseline_calls = ingest_and_count_jvm_calls(range(5000, 5040))
    assert ingest_and_count_jvm_calls(range(2000)) < baseline_calls + 1000
    assert _read_ids(lake) == [*range(5000, 5040), *range(2000)]
