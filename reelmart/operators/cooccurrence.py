"""Exact co-occurrence counts for item pairs, such as the number of users who rated both of two movies.

This is the sparse product of the membership matrix with itself. Its rows are partitioned into blocks of equal cost.
A group's items are encoded and shuffled once to each task that owns some of them, and expanded into pairs there, block
by block, so that a row is computed in one task and filtered before the next shuffle. Nothing is capped or sampled:

* items in too few groups to reach the threshold are pruned first;
* hot groups are excluded from pair expansion where possible (see the two public functions);
* other large groups are split into chunks, so no task holds an entire one;
* the row of an item in very many groups is sharded across several blocks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reelmart.functions.ratings import sum_columns
from reelmart.operators import varints
from reelmart.operators.groups import top_n_per_group
from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.operators.ordering import with_global_position
from reelmart.session import shuffle_partitions
from reelmart.sources.scratch import materialize

CHUNK_SIZE = 2048
PRODUCTS_PER_BLOCK = 2_000_000
PRODUCTS_PER_SHARD = 2_000_000
MAX_BLOCKS_PER_TASK = 16
MAX_OWNERS_PER_TASK = 2_000_000
MAX_GIANTS = 62
# Excluding a hot group lowers the pruning threshold for all other groups. That is only worthwhile if it
# generates more than this many times the products of all regular groups combined.
GIANT_WEIGHT = 1.0
# Every task receives the top candidates of all bitmasks. Hot groups are excluded only while those fit this cap (24 MiB).
MAX_LEADERS = 1 << 20

# The sums needed for a correlation, as exponents of the values of a and b.
MOMENTS = {
    "sum_a": (1, 0),
    "sum_b": (0, 1),
    "sum_aa": (2, 0),
    "sum_bb": (0, 2),
    "sum_ab": (1, 1),
}

FieldArrays = dict[str, np.ndarray]
# A function of (common, size_a, size_b) that works on both Spark columns and NumPy arrays.
SimilarityFn = Callable


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(
        np.append(
            len(keys[0]) > 0, np.any([key[1:] != key[:-1] for key in keys], axis=0)
        )
    )


def _positions_within_runs(*keys: np.ndarray) -> np.ndarray:
    starts, size = _starts(*keys), len(keys[0])
    return np.arange(size) - np.repeat(starts, np.diff(starts, append=size))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _encode_values(values: np.ndarray) -> pa.Array:
    """Encode values as varints. Doubles are byte-swapped first, which turns round values into small integers."""
    return varints.encode_varints(
        values.view(np.int64).byteswap() if values.dtype == np.float64 else values
    )


@dataclass(frozen=True)
class _TileShuffleLayout:
    """Shuffle format for a batch of tiles: one row per target task, with an encoded column per field.

    A tile is a group, or a pair of chunks of a large group. It is replicated to each task that holds some of its
    owners (row items), with its partners (column items) delta-encoded in descending code order. Each owner carries
    its block and its width, the number of partners it needs. With `upper`, it needs only the codes above its own.
    """

    fields: Mapping[str, str]
    upper: bool

    @property
    def schema(self) -> str:
        fields = [
            f"{role}_{name}" for role in ("owner", "partner") for name in self.fields
        ]
        return ", ".join(
            [
                "task INT",
                *(f"{name} BINARY" for name in ("owners", "blocks", "widths", *fields)),
            ]
        )

    def of(self, tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by(
            [("group", "ascending"), ("tile", "ascending"), ("code", "descending")]
        )
        group = tiles["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        entries = {
            name: tiles[name].to_numpy()
            for name in tiles.column_names
            if name != "group"
        }
        tile_starts = _starts(group, entries["tile"])
        tile_ids = np.repeat(
            np.arange(len(tile_starts)), np.diff(tile_starts, append=len(group))
        )
        partners = np.flatnonzero(entries["is_partner"])
        prefix_counts = np.append(0, np.cumsum(entries["is_partner"]))
        starts = prefix_counts[tile_starts]
        ends = prefix_counts[np.append(tile_starts[1:], len(group))]

        owners = np.flatnonzero(entries["is_owner"])
        widths = (
            prefix_counts[owners] if self.upper else ends[tile_ids[owners]]
        ) - starts[tile_ids[owners]]
        active_idx = np.flatnonzero(
            widths > (0 if self.upper else entries["is_partner"][owners])
        )
        active_idx = active_idx[
            np.argsort(entries["task"][owners[active_idx]], kind="stable")
        ]
        owners = owners[active_idx]
        widths = widths[active_idx]
        replica_offsets = np.append(
            _starts(entries["task"][owners], tile_ids[owners]), len(owners)
        )
        first_owners = owners[replica_offsets[:-1]]
        lengths = widths[replica_offsets[1:] - 1]
        partner_idx = _concat_ranges(starts[tile_ids[first_owners]], lengths)
        task_offsets = np.append(
            _starts(entries["task"][first_owners]), len(first_owners)
        )

        partner_data = {name: entries[name][partners] for name in self.fields}
        is_first = starts[tile_ids[partners]] == np.arange(len(partners))
        partner_data["code"] = np.where(
            is_first,
            partner_data["code"],
            np.roll(partner_data["code"], 1) - partner_data["code"],
        )
        columns = {
            "task": entries["task"][first_owners[task_offsets[:-1]]].astype(np.int32),
            "owners": varints.join(
                _encode_values(np.diff(replica_offsets)), task_offsets
            ),
            "blocks": varints.join(
                _encode_values(entries["block"][owners]), replica_offsets[task_offsets]
            ),
            "widths": varints.join(
                _encode_values(widths), replica_offsets[task_offsets]
            ),
        }
        for name in self.fields:
            columns[f"owner_{name}"] = varints.join(
                _encode_values(entries[name][owners]), replica_offsets[task_offsets]
            )
        partner_offsets = np.append(0, np.cumsum(lengths))[task_offsets]
        for name, values in partner_data.items():
            columns[f"partner_{name}"] = varints.join(
                _encode_values(values).take(partner_idx), partner_offsets
            )
        return pa.table(columns)

    def _unpacked(self, name: str, encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values = varints.decode_varints(encoded)
        return (
            values.byteswap().view(np.float64)
            if self.fields[name] == "double"
            else values
        )

    def blocks(self, payload: pa.Table) -> Iterator["_Block"]:
        """Yield the blocks of a task, decoding only the partners of the current block."""
        owner_counts, block_ids, widths = (
            varints.decode_varints(payload[name])
            for name in ("owners", "blocks", "widths")
        )
        replica_ids = np.repeat(np.arange(len(owner_counts)), owner_counts)
        lengths = widths[np.cumsum(owner_counts) - 1]
        owners = {
            name: self._unpacked(name, payload[f"owner_{name}"]) for name in self.fields
        }
        encoded_partners = {
            name: varints.split(payload[f"partner_{name}"], lengths)
            for name in self.fields
        }
        for block_id in np.unique(block_ids):
            idx = np.flatnonzero(block_ids == block_id)
            replicas, inverse = np.unique(replica_ids[idx], return_inverse=True)
            partners = {
                name: self._unpacked(name, encoded.take(replicas))
                for name, encoded in encoded_partners.items()
            }
            deltas = partners["code"]
            starts = np.cumsum(lengths[replicas]) - lengths[replicas]
            delta_sums = np.cumsum(deltas)
            partners["code"] = (
                np.repeat(deltas[starts] + delta_sums[starts], lengths[replicas])
                - delta_sums
            )
            yield _Block(
                {name: values[idx] for name, values in owners.items()},
                partners,
                starts[inverse],
                widths[idx],
            )


class _Block:
    """A row block of the product. Each cell has a `common` count and indices `a` and `b` into `rows` and `columns`."""

    def __init__(
        self,
        owners: FieldArrays,
        partners: FieldArrays,
        starts: np.ndarray,
        widths: np.ndarray,
    ):
        self._owners, self._partners = owners, partners
        self._owner = np.repeat(np.arange(len(widths)), widths)
        self._partner = _concat_ranges(starts, widths)
        (self.rows, row_idx), (self.columns, column_idx) = self._distinct(
            self._owners
        ), self._distinct(self._partners)
        self._cell = (
            row_idx[self._owner] * len(self.columns["code"]) + column_idx[self._partner]
        )
        cells, self.common = np.unique(self._cell, return_counts=True)
        self.a, self.b = np.divmod(cells, len(self.columns["code"]))

    @staticmethod
    def _distinct(entries: FieldArrays) -> tuple[FieldArrays, np.ndarray]:
        codes, inverse = np.unique(entries["code"], return_inverse=True)
        unique_idx = np.empty(len(codes), np.int64)
        unique_idx[inverse] = np.arange(len(inverse))
        return {name: values[unique_idx] for name, values in entries.items()}, inverse

    def moments(self) -> FieldArrays:
        order = np.argsort(self._cell)
        x = self._owners["value"].astype(np.float64)[self._owner[order]]
        y = self._partners["value"].astype(np.float64)[self._partner[order]]
        starts = np.cumsum(self.common) - self.common
        return {
            name: np.add.reduceat(x**i * y**j, starts)
            for name, (i, j) in MOMENTS.items()
        }


@dataclass(frozen=True)
class _Matrix:
    """Materialized `items` (code, item, size), `members` (group, code) and multi-member `groups` (group, members).

    Codes rank the items by descending size, with ties broken by id. They are compact regardless of the ids and also
    determine an item's size: `sizes` holds the first code per size, and n memberships have at most sqrt(2n) distinct sizes.
    """

    items: DataFrame
    members: DataFrame
    groups: DataFrame
    sizes: FieldArrays

    @classmethod
    def of(
        cls,
        memberships: DataFrame,
        group: str,
        item: str,
        at_least: int,
        *values: Column,
    ) -> "_Matrix":
        members = memberships.select(
            col(group).alias("group"), col(item).cast("long").alias("item"), *values
        )
        items = (
            members.filter("item IS NOT NULL")
            .groupBy("item")
            .agg(F.count("*").alias("size"))
        )
        items = with_global_position(
            items.filter(col("size") >= at_least), desc("size"), "item"
        )
        items = items.selectExpr("position AS code", "item", "size")
        members = materialize(
            lookup_join(members, items.drop("size"), "item", spread_by="group").drop(
                "item"
            )
        )
        groups = (
            members.groupBy("group")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        sizes = (
            items.groupBy("size")
            .agg(F.min("code").alias("code"))
            .toArrow()
            .sort_by("code")
        )
        return cls(
            items,
            members,
            materialize(groups),
            {name: sizes[name].to_numpy() for name in sizes.column_names},
        )

    def named(self, cells: DataFrame) -> DataFrame:
        """Map the codes in `a` and `b` back to item ids."""
        joined = lookup_join_pairs(materialize(cells), self.items.drop("size"), "code")
        return joined.withColumns({"a": col("item_a"), "b": col("item_b")}).select(
            *cells.columns
        )

    def largest(self, count: int) -> dict[int, int]:
        """Return the sizes of up to `count` groups that exceed one chunk, largest first."""
        return dict(
            self.groups.filter(col("members") > CHUNK_SIZE)
            .orderBy(desc("members"), "group")
            .take(count)
        )

    def work(self, without: Sequence[int]) -> tuple[float, int]:
        """Return the number of products and memberships across all groups not in `without`."""
        included = self.groups.filter(~col("group").isin(without))
        num_products, num_memberships = included.agg(
            F.sum(col("members") ** 2), F.sum("members")
        ).first()
        return num_products or 1, num_memberships or 1

    def _tiles(self, without: Sequence[int]) -> DataFrame:
        """Replicate each member to every `tile` of its group in which it is an owner or a partner."""
        members = self.members.filter(
            col("group").isNotNull() & ~col("group").isin(without)
        )
        large_groups = self.groups.filter(
            (col("members") > CHUNK_SIZE) & ~col("group").isin(without)
        )
        if large_groups.isEmpty():
            return members.selectExpr(
                "*", "0L AS tile", "true AS is_owner", "true AS is_partner"
            )
        chunked = lookup_join(
            members, materialize(large_groups), "group", "left", spread_by="code"
        )
        chunked = chunked.withColumn(
            "chunks", ceil(coalesce("members", lit(1)) / CHUNK_SIZE)
        )
        chunked = chunked.selectExpr(
            "*",
            "pmod(hash(code), chunks) AS own",
            "explode(sequence(0, chunks - 1)) AS other",
        )
        tile = explode(
            array_distinct(expr("array(own * chunks + other, other * chunks + own)"))
        )
        roles = [
            "tile DIV chunks = own AS is_owner",
            "tile % chunks = own AS is_partner",
        ]
        return chunked.withColumn("tile", tile).selectExpr(
            *(f"`{name}`" for name in members.columns), "tile", *roles
        )

    def multiplied(
        self,
        without: Sequence[int],
        wanted: Callable[[_Block], FieldArrays],
        schema: str,
        upper: bool = False,
    ) -> DataFrame:
        """Compute the product and return the cells that `wanted` selects from each block.

        The cells of an item with several `shards` are partial sums. With `upper`, only the upper triangle
        (column code greater than row code) is complete.
        """
        (num_products, num_memberships), sizes = self.work(without), self.sizes
        num_blocks = math.ceil(num_products / PRODUCTS_PER_BLOCK)
        spark = self.members.sparkSession
        num_map_tasks = max(
            min(num_blocks, shuffle_partitions(spark)),
            num_blocks // MAX_BLOCKS_PER_TASK,
        )
        # Each extra task needs its own copy of the partner lists, so use only as many as cores and memory require.
        parallelism = min(num_map_tasks, spark.sparkContext.defaultParallelism)
        num_tasks = max(
            parallelism,
            num_blocks // MAX_BLOCKS_PER_TASK,
            num_memberships // MAX_OWNERS_PER_TASK + 1,
        )
        fields = dict(self.members.drop("group").dtypes)
        layout = _TileShuffleLayout(fields, upper)
        shards_per_group = num_products / num_memberships / PRODUCTS_PER_SHARD

        def get_item_stats(codes: np.ndarray) -> FieldArrays:
            size = sizes["size"][
                np.searchsorted(sizes["code"], codes, side="right") - 1
            ]
            return {
                "size": size,
                "shards": np.ceil(size * shards_per_group).astype(np.int64),
            }

        def encode_tiles(tiles: pa.Table) -> pa.Table:
            shard = (
                tiles["group_hash"].to_numpy()
                % get_item_stats(tiles["code"].to_numpy())["shards"]
            )
            block, task = np.divmod(
                (tiles["code_hash"].to_numpy() + shard) % num_blocks, num_tasks
            )
            return layout.of(
                tiles.append_column("task", pa.array(task)).append_column(
                    "block", pa.array(block)
                )
            )

        def multiply_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            received = list(batches)
            for block in (
                layout.blocks(pa.Table.from_batches(received)) if received else ()
            ):
                block.rows |= get_item_stats(block.rows["code"])
                block.columns |= get_item_stats(block.columns["code"])
                yield pa.record_batch(wanted(block))

        bucket = pmod(xxhash64("group", "tile"), lit(num_blocks))
        tiles = (
            self._tiles(without)
            .withColumn("portion", bucket)
            .repartition(num_map_tasks, "portion")
        )
        hashed = tiles.withColumns(
            {"group_hash": F.hash("group"), "code_hash": F.hash("code")}
        )
        encoded = hashed.groupBy("portion").applyInArrow(encode_tiles, layout.schema)
        return encoded.repartitionById(num_tasks, "task").mapInArrow(
            multiply_blocks, schema
        )


def _add_hot_group_contributions(
    pairs: DataFrame,
    members: DataFrame,
    hot_groups: Sequence[int],
    moment_cols: Sequence[str],
) -> DataFrame:
    """Update each pair's count and moments with the hot groups that contain both of its items."""
    value = col("value") if moment_cols else lit(1.0)
    hot_group_values = array(
        *(F.max(when(col("group") == hot_group, value)) for hot_group in hot_groups)
    )
    values = (
        members.filter(col("group").isin(*hot_groups))
        .groupBy("code")
        .agg(hot_group_values.alias("giants"))
    )

    def sum_contributions(i: int, j: int) -> Column:
        terms = (
            f"coalesce(pow(giants_a[{n}], {i}) * pow(giants_b[{n}], {j}), 0)"
            for n in range(len(hot_groups))
        )
        return expr(" + ".join(terms))

    totals = {"common": col("common") + sum_contributions(0, 0).cast("long")}
    totals |= {
        name: col(name) + sum_contributions(*MOMENTS[name]) for name in moment_cols
    }
    joined = lookup_join_pairs(
        pairs, materialize(values), "code", "left", keys_like=members
    )
    return joined.withColumns(totals).select(*pairs.columns)


def _as_numeric_column(memberships: DataFrame, name: str) -> Column:
    """Cast a column to long or double. Integers stay integral until multiplied, since small ones encode to one byte."""
    is_integral = isinstance(memberships.select(name).schema[0].dataType, IntegralType)
    return col(name).cast("long" if is_integral else "double").alias("value")


def shared_groups(
    memberships: DataFrame,
    group: str,
    item: str,
    at_least: int,
    value: str | None = None,
) -> DataFrame:
    """Return (a, b, common) with a < b for all item pairs that co-occur in `at_least` groups or more.

    Memberships must be distinct. With a `value` column, each pair also gets the `MOMENTS` over its shared groups.
    Fewer than `at_least` hot groups cannot qualify a pair on their own, so they are only added to pairs from other groups.
    """
    moment_cols, values = (
        (list(MOMENTS), [_as_numeric_column(memberships, value)]) if value else ([], [])
    )
    matrix = _Matrix.of(memberships, group, item, at_least, *values)
    largest_groups = matrix.largest(min(at_least - 1, MAX_GIANTS))
    regular_products = (
        matrix.work(without=list(largest_groups))[0] if largest_groups else 0
    )
    hot_groups = [
        group
        for group, size in largest_groups.items()
        if size**2 > GIANT_WEIGHT * regular_products
    ]
    min_common = at_least - len(hot_groups)

    def select_frequent_pairs(block: _Block) -> FieldArrays:
        a = block.rows["code"][block.a]
        b = block.columns["code"][block.b]
        mask = (a < b) & (
            (block.common >= min_common) | (block.rows["shards"][block.a] > 1)
        )
        cells = {"a": a, "b": b, "common": block.common} | (
            block.moments() if moment_cols else {}
        )
        return {name: column[mask] for name, column in cells.items()}

    schema = ", ".join(
        [
            "a BIGINT, b BIGINT, common BIGINT",
            *(f"{name} DOUBLE" for name in moment_cols),
        ]
    )
    merged = (
        matrix.multiplied(hot_groups, select_frequent_pairs, schema, upper=True)
        .groupBy("a", "b")
        .agg(*sum_columns("common", *moment_cols))
    )
    pairs = merged.filter(col("common") >= min_common)
    if hot_groups:
        pairs = _add_hot_group_contributions(
            pairs, matrix.members, hot_groups, moment_cols
        ).filter(col("common") >= at_least)
    swapped_cols = {
        "a": "b",
        "b": "a",
        "sum_a": "sum_b",
        "sum_b": "sum_a",
        "sum_aa": "sum_bb",
        "sum_bb": "sum_aa",
    }
    canonical_exprs = (
        f"IF(a < b, {name}, {swapped_cols.get(name, name)})" for name in pairs.columns
    )
    return matrix.named(pairs).selectExpr(*canonical_exprs).toDF(*pairs.columns)


_CANDIDATE = "a BIGINT, b BIGINT, size_a BIGINT, size_b BIGINT, in_giants BIGINT, in_others BIGINT"


@dataclass(frozen=True)
class _NeighbourRanker:
    closeness: SimilarityFn
    at_least: int
    count: int

    def best_of_rows(self, block: _Block) -> FieldArrays:
        """Return the top cells of each complete row and all cells of each sharded row.

        Codes follow id order only within a size, so a tie at the cutoff keeps the first items of each size.
        """
        rows = block.rows
        columns = block.columns
        a = block.a
        b = block.b
        hot_common = np.zeros_like(a)
        if "giants" in rows:
            hot_common += np.bitwise_count(rows["giants"][a] & columns["giants"][b])
        common = block.common + hot_common
        off_diagonal = rows["code"][a] != columns["code"][b]
        is_sharded = rows["shards"][a] > 1
        idx = np.flatnonzero(off_diagonal & ~is_sharded & (common >= self.at_least))
        scores = self.closeness(
            common[idx], rows["size"][a[idx]], columns["size"][b[idx]]
        )
        order = np.lexsort((-scores, a[idx]))
        idx, scores = idx[order], scores[order]
        ranks = _positions_within_runs(a[idx]) - _positions_within_runs(a[idx], scores)
        top_idx = idx[
            ranks + _positions_within_runs(a[idx], scores, columns["size"][b[idx]])
            < self.count
        ]
        selected_idx = np.append(top_idx, np.flatnonzero(off_diagonal & is_sharded))
        pair_codes = {
            "a": rows["code"][a[selected_idx]],
            "b": columns["code"][b[selected_idx]],
        }
        sizes = {
            "size_a": rows["size"][a[selected_idx]],
            "size_b": columns["size"][b[selected_idx]],
        }
        return (
            pair_codes
            | sizes
            | {
                "in_giants": hot_common[selected_idx],
                "in_others": block.common[selected_idx],
            }
        )

    def best_by_giants(
        self, items: pa.RecordBatch, candidates: FieldArrays
    ) -> Iterator[pa.RecordBatch]:
        """Yield each item's top candidates, counting only hot groups. These depend only on its bitmask and size."""
        item_classes = (
            pa.table(items)
            .group_by(["giants", "size"], use_threads=False)
            .aggregate([("code", "list")])
        )
        for item_class in item_classes.to_pylist():
            common = np.bitwise_count(
                candidates["giants"] & item_class["giants"]
            ).astype(np.int64)
            idx = np.flatnonzero(common >= self.at_least)
            scores = self.closeness(
                common[idx], item_class["size"], candidates["size"][idx]
            )
            if len(idx) > self.count:
                meets_cutoff = -scores <= np.partition(-scores, self.count)[self.count]
                idx = idx[meets_cutoff]
                scores = scores[meets_cutoff]
            top_idx = idx[np.lexsort((candidates["item"][idx], -scores))][
                : self.count + 1
            ]
            a = np.repeat(item_class["code_list"], len(top_idx))
            b = np.tile(top_idx, len(item_class["code_list"]))
            sizes = {
                "size_a": np.full(len(a), item_class["size"]),
                "size_b": candidates["size"][b],
            }
            counts = {"in_giants": common[b], "in_others": np.zeros_like(a)}
            yield pa.record_batch({"a": a, "b": candidates["code"][b]} | sizes | counts)


def _build_hot_group_masks(
    matrix: _Matrix, largest_groups: list[int], top_n: int
) -> tuple[list[int], DataFrame]:
    """Return the hot groups to exclude, and their items with a `giants` bitmask of hot group membership."""
    hot_members = matrix.members.withColumn(
        "place", array_position(lit(largest_groups), col("group"))
    ).filter("place > 0")
    item_masks = hot_members.groupBy("code").agg(
        expr("bit_or(shiftleft(1L, int(place) - 1)) AS giants")
    )
    item_masks = materialize(item_masks.join(matrix.items, "code"))
    prefix_masks = [(2 << bit) - 1 for bit in range(len(largest_groups))]
    mask_counts = (
        item_masks.groupBy("giants")
        .count()
        .withColumn("mask", explode(lit(prefix_masks)))
    )
    capped_counts = mask_counts.groupBy("mask", expr("giants & mask")).agg(
        least(F.sum("count"), lit(top_n)).alias("leaders")
    )
    candidate_counts = capped_counts.groupBy("mask").sum("leaders").collect()
    mask = max(
        (mask for mask, count in candidate_counts if count <= MAX_LEADERS), default=0
    )
    return largest_groups[: mask.bit_length()], item_masks.withColumn(
        "giants", col("giants").bitwiseAND(mask)
    )


def find_top_similar_items(
    memberships: DataFrame,
    group: str,
    item: str,
    similarity_fn: SimilarityFn,
    at_least: int,
    count: int,
) -> DataFrame:
    """For each item `a`, return the `count` most similar items `b` that share `at_least` groups or more with it.

    The result has columns (a, position, b, common, closeness), with ties broken by id. Memberships must be distinct,
    and `similarity_fn` must increase with the number of shared groups and decrease with the number of groups b is in.

    Items in the same hot groups have the same bitmask. Among those that share no other group with a, the smallest are
    the most similar, so only a few candidates per bitmask are scored and hot groups are never expanded into pairs.
    """
    matrix = _Matrix.of(memberships, group, item, at_least)
    ranker = _NeighbourRanker(similarity_fn, at_least, count)
    largest_groups = list(matrix.largest(MAX_GIANTS))
    hot_groups, item_masks = (
        _build_hot_group_masks(matrix, largest_groups, count + 1)
        if largest_groups
        else ([], None)
    )
    if hot_groups:
        with_masks = lookup_join(
            matrix.members,
            item_masks.select("code", "giants"),
            "code",
            "left",
            spread_by="group",
        )
        matrix = replace(matrix, members=with_masks.fillna(0, ["giants"]))
    candidates = matrix.multiplied(hot_groups, ranker.best_of_rows, _CANDIDATE)
    if hot_groups:
        top_per_mask = top_n_per_group(
            item_masks, ["giants"], ["size", "item"], count + 1
        ).toArrow()
        hot_candidates = {
            name: top_per_mask[name].to_numpy() for name in item_masks.columns
        }

        def rank_by_hot_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                top_pairs
                for items in batches
                for top_pairs in ranker.best_by_giants(items, hot_candidates)
            )

        repartitioned = item_masks.repartition(
            shuffle_partitions(item_masks.sparkSession), "item"
        )
        candidates = candidates.union(
            repartitioned.mapInArrow(rank_by_hot_groups, _CANDIDATE).filter("a != b")
        )
    common = (F.max("in_giants") + F.sum("in_others")).alias("common")
    pairs = (
        candidates.groupBy("a", "b", "size_a", "size_b")
        .agg(common)
        .filter(col("common") >= at_least)
    )
    scored = pairs.withColumn(
        "closeness", similarity_fn(col("common"), col("size_a"), col("size_b"))
    )
    ranked = scored.withColumn(
        "place", rank().over(Window.partitionBy("a").orderBy(desc("closeness")))
    )
    decoded = matrix.named(
        ranked.filter(col("place") <= count).select("a", "b", "common", "closeness")
    )
    top_items = top_n_per_group(decoded, ["a"], [desc("closeness"), "b"], count)
    return top_items.select("a", "position", "b", "common", "closeness")
