"""Iterative message passing on the bipartite user-movie rating graph."""

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from reelmart.operators.frames import bind_to_session
from reelmart.operators.joins import SALT_COLUMN, HotKeys
from reelmart.operators.sizing import (
    choose_bounded_partition_count,
    choose_partition_count,
)
from reelmart.session import run_concurrently, create_isolated_session
from reelmart.sources.scratch import materialize

USER, MOVIE = "user_id", "movie_id"
OPPOSITE_SIDE = {USER: MOVIE, MOVIE: USER}

# Iterations between checkpoints. Checkpointing bounds the plan size and the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

# Each additional block needs its own copy of the values, so a block holds this many times the usual rows per task.
# This is safe because all operations on a block can spill to disk: there are no hash joins.
BLOCK_SCALE = 32

_BLOCK_COLUMN = "_block"

UpdateFn = Callable[[GroupedData], DataFrame]


def _cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache `df` eagerly, because the planner only uses a cache's partitioning once it is populated."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    return df


class RatingGraph:
    """Bipartite graph of distinct (user_id, movie_id) edges with optional extra columns. Use as a context manager.

    The edges are cached twice, partitioned by user and by movie, with hot keys salted. Each step then shuffles
    only one value per node plus the partial aggregates. Edges are never reshuffled and nothing is broadcast.
    """

    _PLANNING: Mapping[str, str] = {}

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        self._partitions = self._partition_count()
        self._sides = run_concurrently(
            edges.sparkSession, OPPOSITE_SIDE, self._partition_by
        )

    def _partition_count(self) -> int:
        return choose_partition_count(self.edges)

    def _partition_by(self, side: str) -> tuple[HotKeys, DataFrame]:
        hot_keys = HotKeys.of(self.edges, [side], self._partitions)
        return hot_keys, _cache_eagerly(
            hot_keys.scatter(self.edges, OPPOSITE_SIDE[side]).repartition(
                self._partitions, side, SALT_COLUMN
            )
        )

    def __enter__(self) -> "RatingGraph":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for _, cached_edges in self._sides.values():
            cached_edges.unpersist()

    def nodes(self, side: str) -> GroupedData:
        """Group the edges by `side` (user or movie)."""
        return self.edges.groupBy(side)

    def carrying(self, values: DataFrame, side: str) -> DataFrame:
        """Join the edges to the node `values` on `side`, using the Spark session of `values`."""
        hot_keys, cached_edges = self._sides[side]
        edges = (
            cached_edges
            if values.sparkSession is cached_edges.sparkSession
            else bind_to_session(values.sparkSession, cached_edges)
        )
        return edges.join(
            hot_keys.replicate(values).hint("shuffle_hash"), [side, SALT_COLUMN]
        )

    def gathered(self, edges: DataFrame, side: str) -> list[DataFrame]:
        """Split `edges` into DataFrames with disjoint `side` keys. All rows of a non-hot key share one partition."""
        return self._sides[side][0].gather(
            edges, side, choose_bounded_partition_count(self.edges)
        )

    def _updated(self, values: DataFrame, side: str, update_fn: UpdateFn) -> DataFrame:
        return update_fn(self.carrying(values, side).groupBy(OPPOSITE_SIDE[side]))

    def alternate(
        self,
        values: DataFrame,
        side: str,
        forward_update: UpdateFn,
        backward_update: UpdateFn,
        iterations: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Run alternating updates: compute the opposite side from `values`, then `side` from the result, and repeat.

        Each update aggregates a node's edges joined with its neighbors' values. Returns the final values
        for `side` and for the opposite side, both materialized.
        """
        opposite_side = OPPOSITE_SIDE[side]
        # Every step has the same known, balanced plan. Disabling AQE also lets the steps reuse generated code.
        fixed_plan_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            **self._PLANNING,
            "spark.sql.shuffle.partitions": str(self._partitions),
        }
        spark = self.edges.sparkSession
        values = bind_to_session(
            create_isolated_session(spark, fixed_plan_conf), values
        )
        for remaining in reversed(range(iterations)):
            opposite_values = self._updated(values, side, forward_update)
            if remaining % CHECKPOINT_INTERVAL == 0:
                opposite_values = materialize(opposite_values)
            values = self._updated(opposite_values, opposite_side, backward_update)
        return materialize(values, into=spark), bind_to_session(spark, opposite_values)


class BlockedRatingGraph(RatingGraph):
    """Block-partitioned graph for updates whose aggregates are much wider than their input values.

    A node's edges are co-located in one block, or in several if it is hot. Each value is sent once to every block
    containing a neighbor of its node and aggregated there, so very few partial aggregates are shuffled.
    Edges are cached sorted by neighbor and sort-merge joined with the values, so blocks can be few and large.
    """

    # Allow a join on block and node to reuse data that is partitioned by block alone.
    _PLANNING = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

    def __init__(self, edges: DataFrame):
        super().__init__(edges)
        self._routes = run_concurrently(
            edges.sparkSession, OPPOSITE_SIDE, self._routes_from
        )

    def _partition_count(self) -> int:
        return choose_bounded_partition_count(self.edges, weight=1 / BLOCK_SCALE)

    def _partition_by(self, side: str) -> tuple[HotKeys, DataFrame]:
        hot_keys = HotKeys.of(self.edges, [side], self._partitions)
        block_id = pmod(F.hash(side, SALT_COLUMN), lit(self._partitions))
        edges_with_block = (
            hot_keys.scatter(self.edges, OPPOSITE_SIDE[side])
            .withColumn(_BLOCK_COLUMN, block_id)
            .drop(SALT_COLUMN)
        )
        blocks = edges_with_block.repartitionById(self._partitions, _BLOCK_COLUMN)
        return hot_keys, _cache_eagerly(
            blocks.sortWithinPartitions(OPPOSITE_SIDE[side], _BLOCK_COLUMN)
        )

    def _routes_from(self, side: str) -> DataFrame:
        """Build the routing table that maps each node to the blocks that need its value."""
        routes = (
            self._sides[OPPOSITE_SIDE[side]][1].select(side, _BLOCK_COLUMN).distinct()
        )
        return _cache_eagerly(
            routes.repartition(self._partitions, side).sortWithinPartitions(side)
        )

    def __exit__(self, *exc_info: object) -> None:
        for routes in self._routes.values():
            routes.unpersist()
        super().__exit__(*exc_info)

    def carrying(self, values: DataFrame, side: str) -> DataFrame:
        spark = values.sparkSession
        routes = bind_to_session(spark, self._routes[side])
        edges = bind_to_session(spark, self._sides[OPPOSITE_SIDE[side]][1])
        routed_values = routes.join(values.hint("merge"), side).repartitionById(
            self._partitions, _BLOCK_COLUMN
        )
        return edges.join(routed_values.hint("merge"), [side, _BLOCK_COLUMN])

    def _updated(self, values: DataFrame, side: str, update_fn: UpdateFn) -> DataFrame:
        if self._sides[OPPOSITE_SIDE[side]][0]:
            return super()._updated(values, side, update_fn)
        return update_fn(
            self.carrying(values, side).groupBy(OPPOSITE_SIDE[side], _BLOCK_COLUMN)
        ).drop(_BLOCK_COLUMN)
