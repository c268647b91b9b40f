"""Tests for the skew-handling and graph operators, using inputs that force their distributed code paths."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from citeflow.operators import joins
from citeflow.operators.components import connected_components
from citeflow.operators.pairs import frequent_pairs, repeated_pairs
from tests.support.plain import find_connected_components
from tests.support.warehouse import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, about two thirds of which have key 0."""
    return spark.range(3000).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id") % 200)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    df = skewed.withColumn("key", nullif("key", lit(9)))
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")], "key int, label string"
    )
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = joins.salted_join(skewed, spark.range(200).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1500


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("1000", False)])
def test_lookup_join_broadcasts_only_below_threshold(
    spark, skewed, configure, capsys, limit, is_broadcast
):
    configure(
        {
            joins.BROADCAST_LIMIT_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    joins.lookup_join(skewed, spark.range(200).toDF("key"), ["key"]).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_join_by_key_rejects_column_name_collisions(skewed):
    with pytest.raises(ValueError, match="id"):
        joins.join_by_key(skewed, skewed.toDF("ID", "key"), ["key"])


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([(1, "a")], "id int, x string")
    second_df = spark.createDataFrame([("b", 2)], "y string, id int")
    assert_same_rows(
        joins.union_all([first_df, second_df, first_df]),
        [(1, "a", None), (2, None, "b"), (1, "a", None)],
    )
    with pytest.raises(ValueError, match="nothing"):
        joins.union_all([])


def test_connected_components_of_chain_hub_and_isolated_nodes_across_merge_levels(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 300)
    node_groups = [
        *map(list, itertools.pairwise(chain)),
        *([7, node] for node in range(100, 250)),
        [3],
        [],
        [5, 5],
    ]
    node_groups += [rng.sample(range(300, 600), 3) for _ in range(60)]
    node_groups = [
        [f"n{node}é" for node in nodes]
        for nodes in rng.sample(node_groups, len(node_groups))
    ]
    df = spark.createDataFrame(
        [(nodes,) for nodes in node_groups], "nodes array<string>"
    )
    assert_same_rows(
        connected_components(df, nodes_per_merge=100),
        find_connected_components(node_groups).items(),
    )


@pytest.fixture
def lists():
    """Return (list_id, items, value) rows with a few long item lists and many short ones."""
    rng = random.Random(3)
    sizes = [200, 200, 130, 65, 64, 1, 0] + [rng.randrange(2, 7) for _ in range(150)]
    return [
        (list_id, rng.sample(range(400), size), rng.choice([1, 2, 3, None]))
        for list_id, size in enumerate(sizes)
    ]


def test_frequent_pairs_match_brute_force_counts(spark, lists):
    item_counts = Counter(item for _, items, _ in lists for item in items)
    pair_counts = Counter(
        pair
        for _, items, _ in lists
        for pair in itertools.combinations(sorted(items), 2)
    )
    pairs_df = frequent_pairs(
        spark.createDataFrame(
            [row[:2] for row in lists], "list_id int, items array<int>"
        ),
        3,
    )
    assert_same_rows(
        pairs_df.select("item_a", "item_b", "lists", "lists_a", "lists_b"),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 3
        ],
    )


def assert_all_pairs_counted(spark, lists):
    values_by_pair = defaultdict(list)
    for _, items, value in lists:
        for pair in itertools.combinations(sorted(items), 2):
            values_by_pair[pair].append(value)
    expected = [
        (
            *pair,
            len(values),
            min(filter(None, values), default=None),
            max(filter(None, values), default=None),
        )
        for pair, values in values_by_pair.items()
        if len(values) > 1
    ]
    assert_same_rows(
        repeated_pairs(
            spark.createDataFrame(lists, "list_id int, items array<int>, value int")
        ),
        expected,
    )


def test_repeated_pairs_match_brute_force_counts(spark, lists):
    assert_all_pairs_counted(spark, lists)


def test_repeated_pairs_with_hot_items_in_short_and_long_lists(
    spark, lists, as_if_large
):
    def add_hot_items(list_id, items):
        return (
            [*items, -3, -2]
            if len(items) > 64
            else [*items, -4, -3, -2, -1][: len(items) + list_id % 5]
        )

    assert_all_pairs_counted(
        spark,
        [
            (list_id, add_hot_items(list_id, items), value)
            for list_id, items, value in lists
        ],
    )


def test_repeated_pairs_skip_null_or_empty_lists_and_null_ids(spark):
    lists = [
        (1, None, 1),
        (2, [], 2),
        (3, [7], 3),
        (None, [7, 8], 4),
        (5, [9, 8, 7], None),
        (6, [7, 9, 6], None),
    ]
    pairs_df = repeated_pairs(
        spark.createDataFrame(lists, "list_id int, items array<int>, value int")
    )
    assert_same_rows(pairs_df, [(7, 9, 2, None, None)])


def test_short_list_items_are_shuffled_once(spark, shuffled_rows):
    rng = random.Random(4)
    assert_all_pairs_counted(
        spark,
        [(list_id, rng.sample(range(5000), 6), list_id + 1) for list_id in range(3000)],
    )
    assert shuffled_rows(sum) < 3000 * 6


def test_identical_lists_are_aggregated_before_shuffle(spark, shuffled_rows):
    assert_all_pairs_counted(
        spark, [(list_id, [1, 2, 3], list_id + 1) for list_id in range(3000)]
    )
    assert shuffled_rows(sum) < 100


def test_long_list_items_are_shuffled_in_batches(spark, shuffled_rows):
    assert_all_pairs_counted(
        spark, [(list_id, list(range(640)), list_id + 1) for list_id in range(2)]
    )
    assert shuffled_rows() < 640 * 4


def test_single_large_list_is_not_expanded_into_all_pairs(spark):
    lists = [(1, list(range(100_000)), 1), (2, [4, 5], 2)]
    pairs_df = repeated_pairs(
        spark.createDataFrame(lists, "list_id int, items array<int>, value int")
    )
    assert_same_rows(pairs_df, [(4, 5, 2, 1, 2)])


def test_pairs_from_identical_long_lists_are_counted_without_being_shuffled(
    spark, shuffled_rows
):
    lists = [(list_id, list(range(300)), list_id) for list_id in range(3)]
    pairs_df = repeated_pairs(
        spark.createDataFrame(lists, "list_id int, items array<int>, value int")
    )
    assert_same_rows(
        pairs_df, [(*pair, 3, 0, 2) for pair in itertools.combinations(range(300), 2)]
    )
    assert shuffled_rows() < 300 * 299 / 2 / 10
