"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

EDIT_KEY = ["head", "tail"]


def with_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col`, which must not be NULL, into one row per edit key and drop the original column.

    A key is the prefix and suffix around a gap of zero or one characters: 'ab' has '|ab', '|b', 'a|b',
    'a|' and 'ab|'. Two strings share a key if and only if they are equal or differ by one insertion, deletion
    or substitution. All strings with the same key therefore match each other, and aggregating by key
    replaces pairwise comparison. Prefix and suffix are 64-bit hashes derived from cumulative sums, which
    keeps the cost linear in the string length.
    """

    @arrow_udf("array<struct<head: bigint, tail: bigint>>")
    def compute_edit_keys(texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        positions = np.arange(len(code_points))

        def accumulate_hashes(distances: np.ndarray) -> np.ndarray:
            return np.append(
                0,
                np.cumsum(
                    pd.util.hash_array((distances << 21) | code_points).view(np.int64)
                ),
            )

        forward_sums = accumulate_hashes(positions - np.repeat(starts, lengths) + 1)
        backward_sums = accumulate_hashes(np.repeat(ends, lengths) - positions)
        key_counts = 2 * lengths + 1
        offsets = np.append(0, np.cumsum(key_counts))
        key_idx = np.arange(offsets[-1]) - np.repeat(offsets[:-1], key_counts)
        start = np.repeat(starts, key_counts)
        end = np.repeat(ends, key_counts)
        prefix_hashes = forward_sums[start + key_idx // 2] - forward_sums[start]
        suffix_hashes = backward_sums[end] - backward_sums[start + (key_idx + 1) // 2]
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(
                [prefix_hashes, suffix_hashes], ["head", "tail"]
            ),
        )

    return (
        df.withColumn(text_col, compute_edit_keys(text_col))
        .select("*", inline(text_col))
        .drop(text_col)
    )
