"""Hamming distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, VLDB 2018).

Split each fingerprint into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
start from which every chain of l consecutive segments differs in at most l * d / m bits. This gives two filters.
A short chain has a small distance budget, so most of its segments match exactly and form a selective bucket key.
Within a bucket, the chain is extended around the ring, and only pairs that stay within budget are compared in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelmart.operators.components import union_find
from reelmart.sources.scratch import materialize

BITS = 64
# Buckets much larger than this are split into blocks, and each pair of blocks is compared within a task.
BLOCK_SIZE = 512
# Bucket sizes are estimated from a 1-in-N sample of fingerprints. The estimates affect partitioning, not results.
SIZING_STEP = 32


@dataclass(frozen=True)
class PigeonringConfig:
    """Distance threshold and search parameters. `segments` and `chain` do not affect which pairs match.

    The defaults give 24 keys of 32 bits, so a trillion fingerprints would have buckets of a few hundred.
    """

    max_distance: int = 3
    segments: int = 8
    chain: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments <= BITS
            and 1 <= self.chain <= self.segments
        ):
            raise ValueError(
                "a ring needs more segments than differing bits, and a chain that fits into it"
            )

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, places: range | set[int]) -> int:
        """Return the bitmask of the segments at offsets `places` in the chain beginning at `start`."""
        boundaries = [
            1 << (BITS * segment // self.segments)
            for segment in range(self.segments + 1)
        ]
        segments = ((start + offset) % self.segments for offset in places)
        return sum(
            boundaries[segment + 1] - boundaries[segment] for segment in segments
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return (start, mask of bits that must match) for every start and mismatch pattern within the budget."""
        return [
            (start, self.mask(start, set(range(self.chain)) - set(mismatches)))
            for start in range(self.segments)
            for mismatches in combinations(range(self.chain), self.budget(self.chain))
            if all(
                n_mismatches <= self.budget(offset + 1)
                for n_mismatches, offset in enumerate(mismatches, 1)
            )
        ]

    def chain_masks(self) -> dict[int, np.ndarray]:
        """Map each budget below the full distance to the bitmasks of its longest chain, indexed by start."""
        starts = range(self.segments)
        return {
            self.budget(length): np.array(
                [self.mask(start, range(length)) for start in starts], np.uint64
            )
            for length in range(1, self.segments)
        }


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by bucket so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield rows[:last_bucket_start]
        buffered = [rows[last_bucket_start:]]
    yield from buffered


def _build_spanning_forest(
    batch: pa.RecordBatch, config: PigeonringConfig
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs within buckets, with at most one edge per input row."""
    buckets, starts, fingerprints = (
        batch[name].to_numpy() for name in ("bucket", "start", "fingerprint")
    )
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    chain_masks = config.chain_masks()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(buckets))
    offset = 1
    while (active := active[active + offset < bucket_ends[active]]).size:
        candidates = active
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        for budget, masks in chain_masks.items():
            within_budget = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matched = candidates[np.bitwise_count(diff_bits) <= config.max_distance]
        roots = union_find(roots, node_indices[np.stack([matched, matched + offset])])
        offset += 1
    is_non_root = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _assign_buckets(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    probes = ", ".join(
        f"({start}Y, {np.uint64(mask).astype(np.int64)}L)"
        for start, mask in config.probes()
    )
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({probes})) AS (start, mask)"
    )
    bucket = xxhash64("start", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(bucket.alias("bucket"), "start", "fingerprint")


def _tile_skewed_buckets(
    fingerprints: DataFrame, config: PigeonringConfig
) -> DataFrame:
    """Assign fingerprints to buckets, splitting each skewed bucket into one tile per pair of blocks."""
    sample = _assign_buckets(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(SIZING_STEP)) == 0), config
    )
    n_blocks = ceil(count("*") * SIZING_STEP / BLOCK_SIZE).alias("blocks")
    skewed_buckets = materialize(
        sample.groupBy("bucket").agg(n_blocks).filter("blocks > 2").hint("rebalance")
    )
    bucketed = (
        _assign_buckets(fingerprints, config)
        .join(skewed_buckets, "bucket", "left")
        .fillna(2, ["blocks"])
    )
    block = pmod(xxhash64("fingerprint"), "blocks")
    replicated = bucketed.withColumn(
        "step", explode(sequence(lit(1), col("blocks") - 1))
    )
    other_block = (block + col("step")) % col("blocks")
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return replicated.select(tile.alias("bucket"), "start", "fingerprint")


def find_spanning_edges(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints with the same connected components as all matching pairs.

    Pairs match if they are within `config.max_distance`. Each bucket emits a spanning forest instead of all pairs,
    so the edge count grows linearly with the size of a near-duplicate cluster.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, config)
            for batch in _align_batches_to_buckets(batches)
        )

    tiles = (
        _tile_skewed_buckets(fingerprints, config)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return tiles.mapInArrow(build_edges, "a BIGINT, b BIGINT")
