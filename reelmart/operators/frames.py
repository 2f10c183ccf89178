"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    inline_outer,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session. This works because a union uses the session of its first input."""
    return create_empty_df(spark, df.schema).union(df)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    The optimizer inlines the expression of a plain projection into every filter and join key that
    uses it. It does not inline through a generator, which here yields exactly one row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed)))


def with_columns_once_unfused(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `with_columns_once`, but evaluate several long expressions outside whole-stage codegen.

    Fused, they compile to a single method of over 8,000 bytes, which the JVM will not JIT-compile. Spark excludes
    a projection with a higher-order function from whole-stage codegen and splits its code into short methods.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    codegen_barrier = size(F.filter(array(lit(True)), lambda x: x))
    computed = F.slice(
        array(struct(*(value.alias(name) for name, value in columns.items()))),
        1,
        codegen_barrier,
    )
    # With a non-outer generator, the optimizer would infer a filter that evaluates the columns again.
    return df.select(*passthrough_cols, computed.alias("_computed")).select(
        *passthrough_cols, inline_outer("_computed")
    )


def labelled(
    label_col: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies the source of each row."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def union_with_table_name(
    dfs: Mapping[str, DataFrame], padded: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a `table_name` column.

    `padded` adds a row of NULLs per table, so that empty tables still appear in grouped results.
    """
    combined = labelled("table_name", dfs)
    if not padded:
        return combined
    single_row = combined.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        [combined, single_row.select(explode(lit(list(dfs))).alias("table_name"))]
    )


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since names read from a file may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))
