"""Connected components of a graph in which nodes are connected if they occur in the same list.

Each list is treated as a hyperedge, which avoids generating all node pairs. Each task merges its lists into local
components (blocks), labelled by their minimum node. A node in several blocks connects them, producing a smaller,
contracted graph. Before the next level, lists are repartitioned by a randomly chosen pivot node, so even a long chain
shrinks by a constant factor at each level.
"""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from citeflow.operators.joins import salted_join
from citeflow.operators.partitioning import salt, salt_count
from citeflow.scratch import materialize_with_metric

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of list elements a task merges at a time, which bounds its memory usage.
NODES_PER_MERGE = 1_000_000


def connected_components(
    hyperedges: DataFrame, nodes_per_merge: int = NODES_PER_MERGE
) -> DataFrame:
    """Return one row per ``node``, with the minimum node of its connected component as ``component``.

    The input ``nodes`` column must hold arrays of non-null numeric, string or binary values.
    """
    levels = []
    is_shared = size("blocks") > 1
    for level in itertools.count():
        # Each merge assigns a node to at most one block, regardless of how many lists contain it.
        by_node = _merge_within_partitions(
            hyperedges, nodes_per_merge, seed=level
        ).groupBy("node")
        blocks, contracted_size = materialize_with_metric(
            by_node.agg(sort_array(collect_set("block")).alias("blocks")),
            F.sum(when(is_shared, size("blocks"))),
        )
        levels.append(blocks.select("node", col("blocks")[0].alias("component")))
        if not contracted_size:
            return _resolve_components(levels)
        contracted_edges = blocks.filter(is_shared).select(col("blocks").alias("nodes"))
        hyperedges = _repartition_by_pivot(
            contracted_edges,
            math.ceil(contracted_size / nodes_per_merge),
            seed=level + 1,
        )


def _min_hash_pivot(seed: int) -> Column:
    return array_min(transform("nodes", lambda node: xxhash64(lit(seed), node)))


def _repartition_by_pivot(
    hyperedges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    with_pivot = hyperedges.withColumn("pivot", _min_hash_pivot(seed))
    num_salts = salt_count(with_pivot, ["pivot"]) if num_partitions > 1 else lit(1)
    return with_pivot.withColumn(
        "part", salt(with_pivot, ["pivot"], num_salts)
    ).repartition(num_partitions, "pivot", "part")


def _resolve_components(levels: list[DataFrame]) -> DataFrame:
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        merged = salted_join(
            level, resolved.toDF("component", "merged_into"), ["component"], "left"
        )
        resolved = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return resolved


def _merge_within_partitions(
    hyperedges: DataFrame, nodes_per_merge: int, seed: int
) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            buffer.append(batch["nodes"])
            buffer_size += len(batch["nodes"].flatten())
            if buffer_size >= nodes_per_merge:
                yield _find_local_components(pa.concat_arrays(buffer))
                buffer, buffer_size = [], 0
        if buffer_size:
            yield _find_local_components(pa.concat_arrays(buffer))

    node_type = hyperedges.schema["nodes"].dataType.elementType
    # Sort for determinism: a task retried after executor loss must split its input into the same merge batches.
    sorted_edges = hyperedges.select(
        "nodes", _min_hash_pivot(seed).alias("pivot")
    ).sortWithinPartitions("pivot", "nodes")
    return sorted_edges.mapInArrow(
        merge, StructType().add("node", node_type).add("block", node_type)
    )


def _find_local_components(hyperedges: pa.ListArray) -> pa.RecordBatch:
    nodes = hyperedges.flatten().unique().sort()
    node_indices = pc.index_in(hyperedges.flatten(), nodes).to_numpy()
    same_edge = np.diff(hyperedges.value_parent_indices().to_numpy()) == 0
    labels = _min_component_labels(
        len(nodes), node_indices[:-1][same_edge], node_indices[1:][same_edge]
    )
    return pa.record_batch([nodes, nodes.take(labels)], ["node", "block"])


def _min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parents = np.arange(num_nodes, dtype=left.dtype)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents
