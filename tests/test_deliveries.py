import json
import re

from reelmart.plans.etl.cleaning import Cleaning
from reelmart.schemas import DATASET_SCHEMAS
from reelmart.sources.dataset import read_table
from reelmart.sources.lake import Lake
from tests.costs import collect_job_metrics, write_random_lake
from tests.support import assert_same_rows, create_df

MAX_COMPILED_METHOD_BYTES = 8000


def _lake_with_a_new_drop(spark, root) -> Lake:
    movies_df = create_df(
        spark,
        DATASET_SCHEMAS["lake_movies"],
        [(line_no, str(line_no), "Old") for line_no in range(2, 2002, 2)],
    )
    lake = Lake.holding(spark, str(root), {"movies": movies_df})
    (root / "movies" / "drops").mkdir()
    (root / "movies" / "drops" / "movies-1.csv").write_text("id,title\n7,Late\n")
    return lake


def test_count_and_incremental_read_avoid_full_table_scan(spark, tmp_path):
    lake = _lake_with_a_new_drop(spark, tmp_path)
    watermarks = lake.marks("movies")
    lake.append(
        "movies",
        create_df(spark, "position long, id string, title string", [(1, "8", "New")]),
        watermarks,
    )

    def check_count_and_new_rows():
        assert lake.count("movies") == 1002
        assert_same_rows(
            lake.added_since("movies", watermarks).select("line_no", "title"),
            [(2002, "New")],
        )

    assert 0 < collect_job_metrics(spark, check_count_and_new_rows).read_rows < 10


def test_count_includes_new_files_and_parts_without_logged_row_count(spark, tmp_path):
    lake = _lake_with_a_new_drop(spark, tmp_path)
    assert (lake.count("movies"), lake.count("users")) == (1001, 0)
    log_entry = json.loads(
        (tmp_path / "movies" / "_log" / "000000001.json").read_text()
    )
    del log_entry["parts"][0]["rows"]
    lake.folder.write_numbered_note(log_entry | {"number": 2}, 2, "movies", "_log")
    assert lake.count("movies") == 1001


def test_ratings_are_parsed_once_and_codegen_stays_within_jit_limit(
    spark, tmp_path, capsys
):
    parsed_df = Cleaning.of(
        "ratings", read_table(spark, write_random_lake(tmp_path, 10), "lake_ratings")
    ).lines
    parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
    parsed_df.explain()
    assert "Filter " not in capsys.readouterr().out
