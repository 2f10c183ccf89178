"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    owners,
    apply_in_chunks,
    concat_ranges,
)
from reelmart.llm.columns import doc_id, whole_text
from reelmart.llm.pigeonring import BITS, PigeonringConfig, find_spanning_edges
from reelmart.llm.words import split_lowercase_words
from reelmart.operators.components import connected_components
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import lookup_join
from reelmart.sources.scratch import materialize, with_row_keys

SHINGLE_WORDS = 3
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_lowercase_words(texts)
    shingle_sizes = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.where(
        shingle_sizes > 0, np.diff(offsets) - shingle_sizes + 1, 0
    )
    text_indices = owners(lengths_to_offsets(shingle_counts))
    shingle_tokens = words.take(
        concat_ranges(
            concat_ranges(offsets[:-1], shingle_counts), shingle_sizes[text_indices]
        )
    )
    shingles = pc.binary_join(
        build_list_array(
            shingle_tokens, lengths_to_offsets(shingle_sizes[text_indices])
        ),
        " ",
    ).cast(pa.binary())
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, BITS // 8)
    )
    byte_histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in byte_histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a BIGINT: the bits set in more than half of its shingles' XXH64 hashes.

    Every occurrence of a shingle counts. A text shorter than a shingle is treated as a single shingle, and a text
    without words has fingerprint 0.
    """
    return apply_in_chunks(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "bigint"
    )


def _with_group_representative(
    df: DataFrame, doc_key: Column, config: PigeonringConfig
) -> DataFrame:
    """Add `first`, the smallest `doc_key` in the group, and `group_size` to each fingerprinted row."""
    keyed_df = with_row_keys(df, "row")
    by_fingerprint = keyed_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min(doc_key).alias("first"), count("*").alias("rows"))
    )
    components_df = connected_components(find_spanning_edges(distinct_df, config)).toDF(
        "fingerprint", "component"
    )
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    members_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_size")
    )
    group_lookup_df = lookup_join(
        members_df.select("fingerprint", "component"),
        groups_df,
        "component",
        spread_by="fingerprint",
    )
    grouped_df = lookup_join(
        keyed_df,
        materialize(group_lookup_df.drop("component")),
        "fingerprint",
        "left",
        spread_by="row",
    )
    return grouped_df.withColumn("first", coalesce("first", doc_key)).fillna(
        1, ["group_size"]
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return each row's doc_id, `fingerprint`, `component_id` and `group_size`.

    A group is a connected component of fingerprints within the configured Hamming distance. Its id is its smallest
    doc_id, or NULL if it has none. All texts without words, including NULL, belong to the group of fingerprint 0.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints_df = documents.select(
        doc_id(), fingerprint(whole_text(), shingle_words).alias("fingerprint")
    )
    grouped_df = _with_group_representative(fingerprints_df, col("doc_id"), config)
    return grouped_df.select(
        "doc_id", "fingerprint", col("first").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest doc_id, with NULLs sorted last.

    Ties are broken by a hash of the text, and then by a hash of the whole row.
    """
    doc_key = struct(
        doc_id().isNull().alias("no_id"),
        zeroifnull(doc_id()).alias("id"),
        xxhash64(whole_text()).alias("text"),
    ).alias("identity")
    fingerprints_df = documents.select(
        doc_key, fingerprint(whole_text(), shingle_words).alias("fingerprint")
    )
    duplicates_df = _with_group_representative(
        fingerprints_df, col("identity"), config
    ).filter("group_size > 1")
    key_counts_df = duplicates_df.groupBy(
        "identity", (col("identity") == col("first")).alias("stays")
    ).count()
    duplicate_keys_df = materialize(key_counts_df.filter("count > 1 OR NOT stays"))

    keyed_df = documents.select(doc_key, struct("*").alias("given"))
    unique_df = keyed_df.join(duplicate_keys_df, "identity", "left_anti").select(
        "given.*"
    )
    if duplicate_keys_df.filter("stays").isEmpty():
        return unique_df
    tied_df = keyed_df.join(duplicate_keys_df.filter("stays"), "identity", "left_semi")
    deduplicated_df = top_n_per_group(
        tied_df, ["identity"], [xxhash64(to_json("given"))], 1
    )
    return unique_df.union(deduplicated_df.select("given.*"))
