"""File exports for downstream tools. Each export function writes a new directory and reads it back as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.files import Folder, generate_unique_name, create_writer


def export_json(df: DataFrame, location: str) -> DataFrame:
    """Write one JSON record per row, preserving row order."""
    create_writer(df).json(location, ignoreNullFields=False)
    return df.sparkSession.read.json(location, schema=df.schema, mode="FAILFAST")


def export_parquet(df: DataFrame, location: str) -> DataFrame:
    create_writer(df).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class ResultExport:
    """A versioned export in which each write atomically replaces the result. Old versions stay on disk but are not read."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def write(self, df: DataFrame) -> None:
        version = self._folder.latest_note("_current")[0] + 1
        result_dir = generate_unique_name("result")
        create_writer(df).parquet(self._folder.path(result_dir))
        self._folder.write_numbered_note(result_dir, version, "_current")

    def path(self) -> str:
        """Return the Parquet directory of the current result."""
        if not (result_dir := self._folder.latest_note("_current")[1]):
            raise FileNotFoundError(f"nothing was exported to {self._folder.location}")
        return self._folder.path(result_dir)

    def read(self) -> DataFrame:
        return self._folder.spark.read.parquet(self.path())
