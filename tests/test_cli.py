"""End-to-end CLI tests on a synthetic lake small enough to compute the expected results by hand."""

import json
from pathlib import Path

import pytest

from reelmart import cli
from reelmart.registry import all_queries
from reelmart.sources.exports import ResultExport
from reelmart.sources.lake import Lake
from reelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, write_dataset

FILES = {
    "films.csv": 'id,title,genre,year\n1,Tide,Drama,2010\n2,Tide,Comedy,\n3,"Salt, Stone",Drama,0\n4,Ember,"",1999\n',
    "users.csv": "id,name,age,country\n1,Ana,30,Peru\n2,Bo,,Peru\n3,Cy,25,NA\n",
    "ratings.csv": "id,user_id,movie_id,score\n1,1,1,5\n2,2,1,4\n3,1,1,4\n4,3,2,5\n5,3,3,1\n6,3,3,512\n",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands LAKE and HOUSE to the lake and warehouse options, and {} to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "lake").mkdir()
    for filename, content in FILES.items():
        (tmp_path / "lake" / filename).write_text(content)

    def run_command(command: str) -> int:
        command = command.replace(
            "LAKE", "--lake {}/lake --movies-file films.csv"
        ).replace("HOUSE", "--warehouse {}/house")
        return cli.main([arg.format(tmp_path) for arg in command.split()])

    return run_command


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query: collect_rows(
        Warehouse(spark, str(tmp_path / "house")).sql(query)
    )


def _read_json_records(output_dir):
    return [
        json.loads(line)
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_refresh_then_report_and_sql(run, ask, capsys):
    assert (
        run("refresh LAKE HOUSE --strict")
        == run("check HOUSE")
        == run("report HOUSE")
        == run("sql HOUSE")
        == 0
    )
    expected_top_movies = [
        ("Tide", "Comedy", 5.0, 1),
        ("Tide", "Drama", 4.33, 3),
        ("Salt, Stone", "Drama", 1.0, 1),
    ]
    assert ask("FROM top_movies") == expected_top_movies
    assert ask("FROM avg_rating_by_country") == [("Peru", 4.33, 3), ("Unknown", 3.0, 2)]
    assert ask("FROM avg_rating_by_age_group") == [
        ("30s", 4.5, 2),
        ("under 20", 4.0, 1),
        ("20s", 3.0, 2),
    ]
    assert ask("FROM best_genre") == [("Comedy", 5.0, 1)]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|country|total_reviews|" in stdout
        and '{"title":"Tide","total_avaliacoes":4}' in stdout
    )


def test_standard_queries_end_to_end_on_small_lake(spark, run, ask, tmp_path, capsys):
    genres = [
        "Sci-Fi",
        "Animation",
        "Crime",
        "Sci-Fi",
        "Thriller",
        "Short",
        "Other",
        "Short",
    ]
    users = [
        "30,Brasil",
        "22,Brasil",
        "25,Germany",
        "40,USA",
        "35,France",
        "55,Brasil",
        "23,Brazil",
    ]
    ratings = "1,1,5 2,1,4 1,1,4 3,2,5 1,3,4 4,4,5 3,4,1 3,4,1 3,4,5 3,4,512 5,5,5 2,5,4 6,7,4 6,7,2 6,7,5 6,8,4 6,8,5"
    movies = [f"{title},{genre},2000" for title, genre in zip("ABCDEFGH", genres)]
    for filename, rows in zip(
        FILES, (movies, [f"Name,{user}" for user in users], ratings.split())
    ):
        csv_body = "".join(f"\n{row_id},{row}" for row_id, row in enumerate(rows, 1))
        (tmp_path / "lake" / filename).write_text(
            FILES[filename].partition("\n")[0] + csv_body
        )
    assert (
        run("refresh LAKE HOUSE")
        == run("sql HOUSE")
        == run("list-movies LAKE --json {}/movies.json")
        == 0
    )
    expected_top_movies = [
        ("B", 5.0),
        ("E", 4.5),
        ("H", 4.5),
        ("A", 4.33),
        ("C", 4.0),
        ("G", 3.67),
        ("D", 3.0),
    ]
    assert ask("SELECT title, avg_score FROM top_movies") == expected_top_movies
    expected_by_country = [
        ("France", 5.0, 1),
        ("USA", 5.0, 1),
        ("Brasil", 4.1, 10),
        ("Germany", 3.0, 4),
    ]
    assert ask("FROM avg_rating_by_country") == expected_by_country
    assert ask("FROM avg_rating_by_age_group") == [
        ("40s", 5.0, 1),
        ("30s", 4.5, 4),
        ("50+", 4.0, 5),
        ("20s", 3.33, 6),
    ]
    printed_rows = [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == "{"
    ]
    assert printed_rows == [
        ("Animation", 5.0, 1),
        ("D", 4),
        ("A", 3),
        ("G", 3),
        ("E", 2),
        ("H", 2),
        ("Brasil", 10),
    ]
    movie_stats = [
        (movie["avgRating"], movie["ratingsCount"])
        for movie in _read_json_records(tmp_path / "movies.json")
    ]
    assert movie_stats == [
        ("4", 3),
        ("5", 1),
        ("4", 1),
        ("104", 5),
        ("4", 2),
        ("—", 0),
        ("3", 3),
        ("4", 2),
    ]
    lake = Lake(spark, str(tmp_path / "lake"), {"movies": "films.csv"})
    assert [lake.top_id(table) + 1 for table in ("movies", "users", "ratings")] == [
        9,
        8,
        18,
    ]


def test_sql_outputs_all_rows_untruncated_and_overwrites_previous_export(
    spark, run, tmp_path, capsys
):
    assert run("merge LAKE HOUSE") == 0
    command = ["sql", "--warehouse", str(tmp_path / "house")]
    output_dir = str(tmp_path / "result")
    long_text_query = "SELECT id, IF(id = 0, NULL, repeat('é\\n', id - 1)) AS `long text` FROM range(300)"
    expected = [
        (row_id, "é\n" * (row_id - 1) if row_id else None) for row_id in range(300)
    ]
    capsys.readouterr()
    assert cli.main([*command, long_text_query]) == 0
    assert [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ] == expected
    for query, rows in (
        (long_text_query, expected),
        ("SELECT genre FROM best_genre", [("Comedy",)]),
    ):
        assert cli.main([*command, query, "--output", output_dir]) == 0
        assert_same_rows(ResultExport(spark, output_dir).read(), rows)


def test_compact_then_refresh_then_recover(run, ask, tmp_path):
    (tmp_path / "lake" / "ratings.csv").write_text(FILES["ratings.csv"] + "1,0,2,3\n")
    assert (
        run("compact LAKE --table ratings")
        == run("refresh LAKE HOUSE")
        == run("recover LAKE HOUSE")
        == 0
    )
    assert ask("SELECT * FROM ratings WHERE id > 5") == [(7, 0, 2, 3)]


def test_failures_return_exit_code_one(run, tmp_path):
    (tmp_path / "lake" / "ratings.csv").write_text(FILES["ratings.csv"] + "7,0,1,5\n")
    assert run("refresh LAKE HOUSE --strict") == 1
    assert run("refresh --lake {}/lake HOUSE") == 1


def test_bulk_load_preserves_raw_values_and_rejects_file_with_invalid_score(run, ask):
    assert run("bulk-load LAKE HOUSE") == 1
    assert ask("SELECT genre, year FROM movies WHERE id IN (2, 4) ORDER BY id") == [
        ("Comedy", None),
        ("", 1999),
    ]
    assert ask("SELECT age, country FROM users ORDER BY id") == [
        (30, "Peru"),
        (None, "Peru"),
        (25, "NA"),
    ]
    assert ask("FROM ratings") == []


@pytest.mark.parametrize("ending", ["4,Di\n", "\n4,Di,,\n"])
def test_bulk_load_rejects_short_or_blank_record(run, ask, tmp_path, ending):
    (tmp_path / "lake" / "users.csv").write_text(FILES["users.csv"] + ending)
    assert run("bulk-load LAKE HOUSE") == 1
    assert ask("FROM users") == []


def test_merge_then_load_drops_then_export_database(run, ask, database, tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "ratings-1.csv").write_text("any header\n9,,4,2\n")
    assert run("merge LAKE HOUSE") == run("load-drops HOUSE --drops {}/drops") == 0
    assert run(f"export-database HOUSE --url {database.url}") == 0
    assert (
        ask("SELECT count(*) FROM ratings")
        == collect_rows(database.query("SELECT COUNT(*) AS n FROM ratings"))
        == [(6,)]
    )


def test_list_commands_return_raw_lake_data_in_file_order(run, tmp_path):
    assert (
        run("list-movies LAKE --json {}/movies.json")
        == run("list-users LAKE --json {}/users.json")
        == 0
    )
    movies = _read_json_records(tmp_path / "movies.json")
    movie_stats = [
        (movie["year"], movie["avgRating"], movie["ratingsCount"]) for movie in movies
    ]
    assert movie_stats == [
        ("2010", "4", 3),
        ("s/ano", "5", 1),
        ("0", "256", 2),
        ("1999", "—", 0),
    ]
    assert _read_json_records(tmp_path / "users.json")[1] == {
        "line_no": 3,
        "id": "2",
        "name": "Bo",
        "age": "",
        "country": "Peru",
    }


def test_batch_and_streaming_requests_are_written_to_lake(spark, run, tmp_path, capsys):
    write_dataset(
        tmp_path / "data",
        request_bodies=[
            (
                1,
                None,
                "/api/movies",
                "application/json",
                '{"title": "Reed", "genre": "Drama"}',
            ),
            (
                2,
                None,
                "/api/ratings",
                "application/x-www-form-urlencoded",
                "movieId=5&user=Di&score=4.50",
            ),
            *((seq, None, "/nowhere") for seq in range(10, 60)),
        ],
        rating_requests=[(3, None, "5", " Di", "2")],
    )
    assert (
        run("ingest LAKE --bodies {}/data/request_bodies.parquet --output {}/data") == 1
    )
    assert run("ingest LAKE --bodies {}/data/request_bodies.parquet") == 0
    assert sorted(
        json.loads(line)["seq"] for line in capsys.readouterr().out.splitlines()
    ) == [1, 2, *range(10, 60)]
    assert (
        run("watch-ratings LAKE --landing {}/data/rating_requests.* --state {}/state")
        == 0
    )
    ratings_df = (
        Lake(spark, str(tmp_path / "lake"))
        .read("ratings")
        .filter("line_no > 7")
        .orderBy("line_no")
    )
    assert collect_rows(ratings_df) == [
        (8, "7", "4", "5", "4.5"),
        (9, "8", "4", "5", "2"),
    ]


def test_named_query_is_written_as_parquet(spark, run, small, tmp_path):
    assert run(f"query top_movies --data {small} --output {{}}/top") == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_every_named_query_is_documented():
    documentation = (Path(__file__).parents[1] / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in documentation
    ] == []
