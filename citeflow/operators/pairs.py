"""Co-occurrence counts for pairs of items in per-record lists.

Pairs are generated only within each record's list. There is no self-join on the item, so an item that appears in a
third of all records costs no more per record than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from citeflow.functions.arrays import contains_value
from citeflow.operators.joins import lookup_join, salted_join, union_all
from citeflow.operators.partitioning import (
    partition_count_for_work,
    salt_count,
    repartition_for_compute,
)
from citeflow.scratch import materialize, materialize_with_metric

_ITEMS_PER_SLICE = 64
_ITEMS_PER_BUCKET = 32
_COOCCURRENCES_PER_TASK = 1_000_000


def frequent_pairs(lists: DataFrame, min_support: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_support`` lists.

    The output column ``lists`` is the support of the pair; ``lists_a`` and ``lists_b`` are the support of each item.

    The input must be materialized, with a unique ``list_id`` and distinct non-null ``items`` from a bounded vocabulary.
    Pairs are pre-aggregated within each task, so shuffle size depends on the vocabulary, not on the number of lists.
    Long lists are first pruned to the items that meet ``min_support`` individually, then split across tasks.
    """
    item_counts = lists.select(explode("items").alias("item")).groupBy("item").count()
    frequent_items = materialize(item_counts.filter(col("count") >= min_support))
    is_long = F.size("items") > _ITEMS_PER_SLICE
    long_entries = lists.filter(is_long).select(
        "list_id", explode("items").alias("item")
    )
    pruned = lookup_join(long_entries, frequent_items, ["item"], "left_semi").groupBy(
        "list_id"
    )
    long_slices = repartition_for_compute(
        _slice_lists(pruned.agg(collect_list("item").alias("items"))),
        "list_id",
        "strip",
    )
    return (
        _explode_pairs(_slice_lists(lists.filter(~is_long)).unionByName(long_slices))
        .groupBy(col("first").alias("item_a"), col("second").alias("item_b"))
        .agg(count("*").alias("lists"))
        .filter(col("lists") >= min_support)
        .join(frequent_items.toDF("item_a", "lists_a"), "item_a")
        .join(frequent_items.toDF("item_b", "lists_b"), "item_b")
    )


def repeated_pairs(lists: DataFrame) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing at least two ``lists``, with ``min_value`` and ``max_value`` over them.

    The input has a unique ``list_id``, distinct non-null ``items`` and a ``value``. Lists with a null id are ignored.

    Short lists are aggregated first, in one shuffle. These counts are final unless both items also appear in long
    lists; only such pairs are carried forward and aggregated with the long lists.

    Long lists use the prefix filter from set-overlap joins (Chaudhuri, Ganti and Kaushik, 2006): each item is excluded
    from its longest list. Two items that share two lists still co-occur in the shorter one, so no pair is lost, while
    a very long list yields pairs only among items that appear in an even longer one. One lookup per candidate pair
    then restores the single list that may be missing from its count.

    Pairs are generated only in the task that aggregates them, and the partition count scales to bound per-task work.
    """
    size = F.size("items")
    is_long = F.size("items") > _ITEMS_PER_SLICE
    lists, short_work = materialize_with_metric(
        lists.dropna(subset="list_id"), F.sum(when(~is_long, size**2 / 2))
    )
    entries = lists.filter(is_long).select(
        "list_id", "value", size.alias("size"), explode("items").alias("item")
    )
    longest_lists, long_work = _find_longest_lists(entries)

    short_pairs = _aggregate_short_list_pairs(
        lists.filter(~is_long),
        longest_lists,
        partition_count_for_work(lists, short_work, _COOCCURRENCES_PER_TASK),
    )
    resolved, unresolved, unresolved_work = _split_resolved_pairs(
        short_pairs, longest_lists
    )

    buckets = materialize(_bucket_items(entries, longest_lists))
    cooccurrences = _generate_cooccurrences(_exclude_longest_lists(buckets)).union(
        _pairs_to_cooccurrences(unresolved)
    )
    pair_counts = _count_cooccurrences(
        cooccurrences,
        buckets,
        partition_count_for_work(
            lists, long_work + unresolved_work, _COOCCURRENCES_PER_TASK
        ),
    )
    ordered_pair = least("item", "partner").alias("item_a"), greatest(
        "item", "partner"
    ).alias("item_b")
    return (
        union_all([resolved, pair_counts])
        .filter(col("lists") >= 2)
        .select(*ordered_pair, "lists", "min_value", "max_value")
    )


def _find_longest_lists(entries: DataFrame) -> tuple[DataFrame, float]:
    """Return each item's ``longest`` list, materialized, and the sizes of its other lists summed over all items."""
    item_stats = entries.groupBy("item").agg(
        F.max(struct("size", "list_id")).alias("longest"), F.sum("size").alias("all")
    )
    materialized, partner_count = materialize_with_metric(
        item_stats, F.sum(col("all") - col("longest.size"))
    )
    return materialized.drop("all"), partner_count


def _aggregate_short_list_pairs(
    lists: DataFrame, longest_lists: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate pairs ``item < partner`` over short ``lists`` and attach the item's ``longest`` list, if any.

    Each item is shuffled once per list, together with all its partners. Pairs for hot items are generated and
    pre-aggregated map-side instead, so items that co-occur in very many records do not overload one task. The number
    of hot items stays small regardless of input size.
    """

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        aggs = (
            count("*").alias("lists"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        return (
            df.withColumn("partner", explode("partners"))
            .groupBy("item", "partner")
            .agg(*aggs)
        )

    size = F.size("items")
    item_partners = _slice_lists(lists).select(
        "*", posexplode(F.slice("items", 1, size - 1)).alias("place", "item")
    )
    item_partners = item_partners.select(
        "item", "value", F.slice("items", col("place") + 2, size).alias("partners")
    )
    is_hot = salt_count(item_partners, ["item"]) > 1
    hot_pairs = aggregate_pairs(item_partners.filter(is_hot)).join(
        broadcast(longest_lists.filter(is_hot)), "item", "left"
    )
    other_pairs = aggregate_pairs(
        item_partners.filter(~is_hot).repartition(num_partitions, "item")
    )
    return other_pairs.join(
        longest_lists.repartition(num_partitions, "item").hint("merge"), "item", "left"
    ).union(hot_pairs)


def _split_resolved_pairs(
    pairs: DataFrame, longest_lists: DataFrame
) -> tuple[DataFrame, DataFrame, float]:
    """Return the repeated ``pairs`` that cannot occur in a long list, all pairs that can, and the latter's count."""
    is_repeated = col("lists") >= 2
    in_long_list = col("longest").isNotNull()
    by_item = materialize(pairs.filter(is_repeated | in_long_list))
    candidates = by_item.filter(in_long_list).withColumnRenamed(
        "longest", "item_longest"
    )
    candidates = salted_join(
        candidates,
        longest_lists.toDF("partner", "longest").hint("merge"),
        ["partner"],
        "left",
    )
    by_partner, unresolved_count = materialize_with_metric(
        candidates.filter(is_repeated | in_long_list), count_if(in_long_list)
    )
    return (
        union_all([by_item.filter(~in_long_list), by_partner.filter(~in_long_list)]),
        by_partner.filter(in_long_list),
        unresolved_count,
    )


def _bucket_items(entries: DataFrame, longest_lists: DataFrame) -> DataFrame:
    """Group each list's ``items`` into buckets. Items with the same ``longest`` list tend to share other lists too."""
    joined = salted_join(entries, longest_lists.hint("merge"), ["item"])
    return joined.groupBy("list_id", "value", "longest", *_bucket_key_columns()).agg(
        collect_list("item").alias("items")
    )


def _bucket_key_columns() -> tuple[Column, Column]:
    # An item maps to the same bucket in every list, and longer lists are split into more buckets.
    bucket_id = pmod(F.hash("item"), ceil(col("longest.size") / _ITEMS_PER_BUCKET))
    return col("longest.list_id").alias("longest_id"), bucket_id.alias("part")


def _exclude_longest_lists(buckets: DataFrame) -> DataFrame:
    return buckets.filter(col("list_id") != col("longest_id"))


def _generate_cooccurrences(filtered_buckets: DataFrame) -> DataFrame:
    """Pair each bucket's ``items`` with co-occurring ``partners``; ``lists`` holds the co-occurrence count.

    Items are ordered by the list they were excluded from and paired with the items before them. The output
    ``list_id``, which all ``partners`` were excluded from, is therefore the shorter of a pair's two excluded lists,
    and the only one that may be missing from its count.
    """
    item_buckets = repartition_for_compute(filtered_buckets, "list_id")
    partner_groups = item_buckets.groupBy("list_id", "longest").agg(
        flatten(collect_list("items"))
    )
    joined = item_buckets.join(
        partner_groups.toDF("list_id", "sat_out", "partners").hint("merge"), "list_id"
    )
    metrics = (
        lit(1).alias("lists"),
        col("value").alias("min_value"),
        col("value").alias("max_value"),
    )
    ordered_pairs = joined.filter(col("sat_out") <= col("longest"))
    return ordered_pairs.select(
        "sat_out.list_id", "longest_id", "part", "items", "partners", *metrics
    )


def _pairs_to_cooccurrences(pairs: DataFrame) -> DataFrame:
    """Convert aggregated short-list pairs to the item ordering and schema of ``_generate_cooccurrences``."""
    item = struct(col("item_longest").alias("longest"), "item")
    partner = struct("longest", col("partner").alias("item"))
    metrics = "lists", "min_value", "max_value"
    return (
        pairs.withColumns(
            {"earlier": least(item, partner), "later": greatest(item, partner)}
        )
        .select("earlier", "later.*", *metrics)
        .select(
            "earlier.longest.list_id",
            *_bucket_key_columns(),
            array("item"),
            array("earlier.item"),
            *metrics,
        )
    )


def _count_cooccurrences(
    cooccurrences: DataFrame, buckets: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate by ``item`` and ``partner``, adding back the partner's excluded list if it contains the item."""
    join_keys = ["list_id", "longest_id", "part"]
    bucket_members = buckets.select(
        *join_keys, "value", col("items").alias("members")
    ).repartition(num_partitions, *join_keys)
    joined = cooccurrences.repartition(num_partitions, *join_keys).join(
        bucket_members.hint("merge"), join_keys, "left"
    )
    # Two items excluded from the same list are paired in both directions, so keep only one.
    is_ordered = (col("list_id") != col("longest_id")) | (col("partner") < col("item"))
    restored_value = when(col("restored"), col("value"))
    return (
        joined.withColumn("item", explode("items"))
        .withColumn("restored", contains_value("members", col("item")))
        .withColumn("partner", explode("partners"))
        .filter(is_ordered)
        .groupBy(*join_keys, "item", "partner")
        .agg(
            (F.sum("lists") + F.max("restored").cast("int")).alias("lists"),
            F.min(least("min_value", restored_value)).alias("min_value"),
            F.max(greatest("max_value", restored_value)).alias("max_value"),
        )
    )


def _slice_lists(lists: DataFrame) -> DataFrame:
    # Emit one row per _ITEMS_PER_SLICE items, with the sorted list's suffix from that offset; short lists stay one row.
    offsets = sequence(lit(1), F.size("items") - 1, lit(_ITEMS_PER_SLICE))
    sorted_lists = lists.filter(F.size("items") > 1).withColumn(
        "items", sort_array("items")
    )
    slices = sorted_lists.withColumn("strip", explode(offsets))
    return slices.withColumn("items", F.slice("items", col("strip"), F.size("items")))


def _explode_pairs(slices: DataFrame) -> DataFrame:
    first_items = slices.select(
        "*", posexplode(F.slice("items", 1, _ITEMS_PER_SLICE)).alias("place", "first")
    )
    remaining_items = F.slice("items", col("place") + 2, F.size("items"))
    return first_items.withColumn("second", explode(remaining_items)).drop(
        "items", "strip", "place"
    )
