from reelmart.plans.etl import queries
from reelmart.sources.lake import Lake
from tests.costs import collect_job_metrics, write_random_lake
from tests.support import assert_same_rows, create_df

NUM_RATINGS = 20_000


def test_refresh_limits_bytes_shuffled_and_written_per_rating(spark, tmp_path):
    dataset = write_random_lake(tmp_path, NUM_RATINGS)
    metrics = collect_job_metrics(
        spark, lambda: queries.refresh_warehouse(spark, dataset).collect()
    )
    assert metrics.written_bytes < 20 * NUM_RATINGS
    assert metrics.shuffled_bytes + metrics.written_bytes < 70 * NUM_RATINGS


def test_reads_compressed_and_uncompressed_part_files_as_one_table(spark, tmp_path):
    for movie_id, compressed in enumerate([False, True]):
        lake = Lake(spark, str(tmp_path), compressed=compressed)
        movies = create_df(
            spark,
            "position long, id string, title string",
            [(1, str(movie_id), ' "É",\r\n')],
        )
        lake.append("movies", movies, lake.marks("movies"))
    assert {file.suffix for file in tmp_path.rglob("part-*.csv*")} == {".csv", ".gz"}
    assert_same_rows(
        lake.read_or_empty("movies").select("id", "title"),
        [(movie_id, ' "É",\r\n') for movie_id in "01"],
    )
