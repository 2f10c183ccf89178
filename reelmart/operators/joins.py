"""Skew-aware joins between large DataFrames and lookup tables."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, lit, zeroifnull
from pyspark.sql.types import IntegralType

from reelmart.operators.sizing import fits_broadcast
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

SALT_COLUMN = "_salt"
SAMPLED_SHARE = 0.01
MAX_HOT_KEYS = 4096
# Each salt bucket holds at most this fraction of an average partition, since several may hash to the same partition.
SALT_BUCKET_FRACTION = 1 / 8


class KeySample:
    """A sample of key columns shared by several joins, materialized only if one of them needs a shuffle.

    `parse_fn` extracts keys from the sampled rows when doing so for all rows would be too expensive.
    """

    def __init__(
        self,
        keys: DataFrame,
        parse_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._keys = keys
        self._parse = parse_fn

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(self._parse(self._keys.sample(SAMPLED_SHARE, seed=0)))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key. `salt_count` is a SQL expression for a key's number of salt buckets."""

    salt_count: str

    @classmethod
    def of(
        cls, source: DataFrame | KeySample, key_cols: Sequence[str], num_partitions: int
    ) -> "HotKeys":
        """Detect hot keys from a sample. Sampling affects only partitioning, never the join result."""
        sample = (
            source.rows
            if isinstance(source, KeySample)
            else source.select(*key_cols).sample(SAMPLED_SHARE, seed=0)
        )
        # Equal integers must have the same hash on both sides of a join, regardless of their widths.
        integer_cols = [
            field.name
            for field in sample.schema
            if isinstance(field.dataType, IntegralType)
        ]
        widened_cols = (
            f"bigint({name})" if name in integer_cols else name for name in key_cols
        )
        hash_expr = f"xxhash64({', '.join(widened_cols)})"
        counts = sample.selectExpr(f"{hash_expr} AS key").rollup("key").count()
        top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS))
        bucket_size = top_counts.pop(None, 0) / num_partitions * SALT_BUCKET_FRACTION
        keys_by_salt_count = defaultdict(list)
        for key_hash, count in top_counts.items():
            if count > max(bucket_size, 1):
                keys_by_salt_count[
                    2 ** math.ceil(math.log2(count / bucket_size))
                ].append(f"{key_hash}L")
        cases = " ".join(
            f"WHEN {hash_expr} IN ({', '.join(keys)}) THEN {n}"
            for n, keys in keys_by_salt_count.items()
        )
        return cls(f"CASE {cases} ELSE 1 END" if cases else "1")

    def __bool__(self) -> bool:
        return self.salt_count != "1"

    def is_hot(self) -> Column:
        return expr(self.salt_count) > 1

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add a salt to each row. The salt is deterministic, so task retries produce the same value."""
        return df.withColumn(
            SALT_COLUMN, expr(f"pmod(hash({spread_by}), {self.salt_count})")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        return lookup_df.withColumn(
            SALT_COLUMN, expr(f"explode(sequence(0, {self.salt_count} - 1))")
        )

    def gather(self, df: DataFrame, key: str, num_partitions: int) -> list[DataFrame]:
        """Split into regular rows, repartitioned by key, and any hot-key rows, left unshuffled."""
        regular_df = df.filter(~self.is_hot()).repartition(num_partitions, key)
        return [regular_df, df.filter(self.is_hot())] if self else [regular_df]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled and
    hot keys are salted by the `spread_by` column, which must vary within a key. If `df` is expensive
    to compute, pass a cheaper DataFrame or a sample with the same hot keys as `keys_like`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = HotKeys.of(
        df if keys_like is None else keys_like,
        join_keys,
        shuffle_partitions(df.sparkSession),
    )
    return (
        hot_keys.scatter(df, spread_by)
        .join(hot_keys.replicate(lookup_df), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_membership_flag(
    df: DataFrame,
    ids: DataFrame,
    flag_col: str,
    *,
    spread_by: str,
    keys_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Add `flag_col`, indicating whether a row's key is in `ids`, a single key column of distinct integers.

    If `ids` is too large to broadcast, it is packed into a bitmap of 64-bit words. `df` is shuffled only
    if the bitmap is also too large.
    """
    (key,) = ids.columns
    if not fits_broadcast(ids):
        word_idx = expr(f"shiftright(bigint({key}), 6)")
        bit = expr(f"shiftleft(1L, int({key} & 63))")
        bitmap = materialize(
            ids.groupBy(word_idx.alias("_word")).agg(bit_or(bit).alias("_bits"))
        )
        if fits_broadcast(bitmap):
            joined = df.join(broadcast(bitmap), word_idx == col("_word"), "left")
            return joined.withColumn(
                flag_col, zeroifnull(bit.bitwiseAND(col("_bits"))) != 0
            ).drop(*bitmap.columns)
    joined = lookup_join(
        df,
        ids.withColumn(flag_col, lit(True)),
        key,
        "left",
        spread_by=spread_by,
        keys_like=keys_like,
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def prefilter_by_keys(df: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Semi-join a large `df` to a small batch's keys to avoid shuffling all of it. Otherwise return `df` unfiltered."""
    keys = batch.select(on)
    return (
        df.join(broadcast(keys), on, "left_semi")
        if fits_broadcast(keys) and not fits_broadcast(df)
        else df
    )


def lookup_join_pairs(
    pairs: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join both sides of (a, b) pairs to a lookup table, suffixing its non-key columns with _a and _b."""
    pair_keys = (
        pairs.select("a", "b")
        if keys_like is None
        else keys_like.select(key, key).toDF("a", "b")
    )
    joined, sample = pairs, KeySample(pair_keys)
    for side, other_side in (("a", "b"), ("b", "a")):
        renamed = lookup_df.toDF(
            *(side if name == key else f"{name}_{side}" for name in lookup_df.columns)
        )
        joined = lookup_join(
            joined, renamed, side, how, spread_by=other_side, keys_like=sample
        )
    return joined
