from collections import defaultdict
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from reelmart.operators import components, cooccurrence, ordering
from reelmart.operators.constraints import (
    ConstraintViolation,
    require_no_violations,
    violations,
)
from reelmart.operators.groups import deduplicate_by_key
from reelmart.operators.joins import lookup_join, prefilter_by_keys
from reelmart.operators.spelling import with_edit_keys
from reelmart.schemas import WAREHOUSE_SCHEMAS
from reelmart.session import overridden
from tests import by_hand
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 40 END AS key"
    )
    lookup_df = spark.range(30).selectExpr("int(id) AS key", "id * 2 AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, spread_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "IF(id < 2700, 1, id) AS key")
    joined = lookup_join(df, spark.range(3000).toDF("key"), "key", spread_by="id")
    assert (
        max(
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        )
        < 1200
    )


def test_prefilter_by_keys_applies_only_to_small_batches(spark):
    large_df = spark.range(10_000_000)
    assert prefilter_by_keys(large_df, spark.range(5), "id").count() == 5
    assert prefilter_by_keys(large_df, spark.range(5_000_000), "id") is large_df


def test_deduplicate_by_key_keeps_first_row_including_nulls(spark):
    df = create_df(
        spark,
        "id long, line long, value string",
        [(1, 9, "late"), (1, 2, None), (2, 5, "only")],
    )
    assert_same_rows(
        deduplicate_by_key(df, "id", "line"), [(1, 2, None, 2), (2, 5, "only", 1)]
    )


def test_running_aggregates_and_lag_span_slice_and_block_boundaries(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "NEIGHBOUR_BLOCK", 7)
    values = Random(0).choices(range(-50, 50), k=100)
    ordered = ordering.with_global_position(
        create_df(spark, "key long, value long", enumerate(values)).repartition(4),
        "key",
    )
    assert ordered.select(ordering.SLICE).distinct().count() > 1
    running = ordering.with_running_sum(ordered, "sum", col("value"))
    running = ordering.with_running_max(running, "max", col("value"), start=0)
    result = ordering.with_previous_row(running, "value").select(
        "key", "position", "sum", "max", "previous.value"
    )
    running_max = list(accumulate(values, max, initial=0))[1:]
    assert_same_rows(
        result,
        zip(
            range(100), range(1, 101), accumulate(values), running_max, [None, *values]
        ),
    )


def test_strings_share_edit_key_iff_within_one_edit(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("a\0\U0001f3ac", repeat=size)
    ]
    texts += ["x" * 3000, "x" * 1500 + "y" + "x" * 1500, "x" * 2998]
    keys = defaultdict(set)
    for index, *key in collect_rows(
        with_edit_keys(
            create_df(spark, "id long, text string", enumerate(texts)), "text"
        )
    ):
        keys[texts[index]].add(tuple(key))
    for left, right in combinations(texts, 2):
        assert bool(keys[left] & keys[right]) == by_hand.within_one_edit(left, right)


def test_connected_components_merges_chains_and_stars_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    edges = (
        [(node, node + 1) for node in range(-100, 100)]
        + [(500, leaf) for leaf in range(501, 600)]
        + [(900, 900)]
    )
    Random(0).shuffle(edges)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        labelled = components.connected_components(
            create_df(spark, "a long, b long", edges)
        )
    result = collect_rows(
        labelled.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in result) == sorted(
        map(sorted, by_hand.connected_components(edges))
    )


@pytest.mark.parametrize("at_least", [1, 2, 5])
def test_cooccurrence_is_exact_with_large_groups_chunking_and_sharding(
    spark, as_if_large, monkeypatch, at_least
):
    monkeypatch.setattr(cooccurrence, "CHUNK_SIZE", 6)
    monkeypatch.setattr(cooccurrence, "GIANT_WEIGHT", 0)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_SHARD", 30)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 200)
    rng = Random(at_least)
    sizes = [30, 25, 20, *[4] * 40]
    groups = [
        {item: rng.randint(1, 5) for item in [0, *rng.sample(range(30), size)]}
        for size in sizes
    ]
    memberships = [
        (index, *entry) for index, group in enumerate(groups) for entry in group.items()
    ]
    df = create_df(spark, "g long, i long, v int", memberships)
    result = collect_rows(cooccurrence.shared_groups(df, "g", "i", at_least, value="v"))

    def compute_pair_sums(a, b):
        values = [(group[a], group[b]) for group in groups if a in group and b in group]
        return [
            sum(terms)
            for terms in zip(*((1, x, y, x * x, y * y, x * y) for x, y in values))
        ] or [0]

    expected = [
        [a, b]
        for a, b in combinations(range(30), 2)
        if compute_pair_sums(a, b)[0] >= at_least
    ]
    assert sorted(sorted(row[:2]) for row in result) == expected
    assert all(totals == compute_pair_sums(a, b) for a, b, *totals in result)


@pytest.mark.parametrize(
    ("max_leaders", "products_per_shard"), [(1000, 10**6), (16, 40), (0, 100)]
)
def test_top_similar_items_are_exact_with_deferred_large_groups(
    spark, monkeypatch, max_leaders, products_per_shard
):
    monkeypatch.setattr(cooccurrence, "CHUNK_SIZE", 6)
    monkeypatch.setattr(cooccurrence, "MAX_LEADERS", max_leaders)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_SHARD", products_per_shard)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_BLOCK", 300)
    rng = Random(0)
    groups = [{0, *rng.sample(range(90), size)} for size in [80, 70, 60, 45, *[3] * 40]]
    df = create_df(
        spark,
        "g long, i long",
        [(index, item) for index, group in enumerate(groups) for item in group],
    )
    expected = []
    for a in range(90):
        counts = {
            b: (
                sum(a in g and b in g for g in groups),
                sum(a in g or b in g for g in groups),
            )
            for b in range(90)
        }
        ranked = sorted(
            (-common / union, b, common)
            for b, (common, union) in counts.items()
            if b != a and common >= 2
        )
        expected += [
            (a, rank, b, common, -score)
            for rank, (score, b, common) in enumerate(ranked[:3], 1)
        ]
    result = cooccurrence.find_top_similar_items(
        df,
        "g",
        "i",
        lambda common, count_a, count_b: common / (count_a + count_b - common),
        2,
        3,
    )
    assert_same_rows(result, expected)


def test_each_constraint_reports_only_violating_rows(spark):
    rows = {
        "movies": [
            (1, "", None, None),
            (2, None, None, None),
            (3, "a", None, None),
            (3, "b", None, None),
        ],
        "users": [(1, "a", None, None), (None, "b", None, None)],
        "ratings": [
            (1, 1, 1, 5),
            (2, None, None, None),
            (3, 0, 1, 1),
            (4, 1, 9, 1),
            (5, 1, 1, 512),
        ],
    }
    result = violations(
        {
            table: create_df(spark, WAREHOUSE_SCHEMAS[table], rows[table])
            for table in rows
        }
    )
    assert_same_rows(
        result,
        [
            ("movies", "title_not_null", 2),
            ("movies", "primary_key", 3),
            ("users", "primary_key", None),
            ("ratings", "user_id_exists", 3),
            ("ratings", "movie_id_exists", 4),
            ("ratings", "score_in_range", 5),
        ],
    )
    with pytest.raises(ConstraintViolation):
        require_no_violations(result, "broken")
