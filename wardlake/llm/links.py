"""Compute connected components from edges, and find edges between components within groups of any size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.graphs import connected_components
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, least bigint"
EDGES_PER_TASK = 1 << 20

# Takes a tile's rows and returns a function that selects the candidate rows sharing an edge with a given row.
EdgePredicate = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def _make_edges_table(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    not_self_loop = src != dst
    return pa.table(
        {
            "node": np.maximum(src, dst)[not_self_loop],
            "least": np.minimum(src, dst)[not_self_loop],
        }
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    """Connect each node directly to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["least"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    while np.not_equal(*(roots := parent[endpoints.reshape(2, -1)])).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return _make_edges_table(nodes, nodes[parent])


def components(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each node of `EDGES_SCHEMA` edges to its component's smallest node, `least`, which itself gets no row.

    Buckets of bounded size are contracted in memory first. This leaves little work for the distributed
    passes, which are skipped if there is only one bucket.
    """
    links = materialize(links)
    num_buckets = max(-(-links.count() // edges_per_task), 1)
    bucketed = links.withColumn(
        "lot", pmod(xxhash64("node"), lit(num_buckets))
    ).groupBy("lot")
    contracted = bucketed.applyInArrow(_contract_edges, EDGES_SCHEMA)
    return (
        materialize(contracted)
        if num_buckets == 1
        else connected_components(contracted)
    )


def with_component(
    df: DataFrame, component_map: DataFrame, output_column: str = "component"
) -> DataFrame:
    """Add each `node`'s component id (the component's smallest node), given the result of `components`."""
    joined = lookup(df, broadcast_if_small(component_map), ["node"])
    return joined.withColumn(output_column, coalesce("least", "node")).drop("least")


def _build_block_pairs(
    members: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    """Replicate members into tiles (block pairs) so that every cross-component pair in a group shares a tile.

    A group's largest component gets dedicated blocks, which are not paired with each other. A huge
    component plus a few other members therefore takes linear work, and a single-component group takes none.
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum(weight).alias("weight")
    )
    layouts = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outside_blocks"
        ),
        ceil(F.max("weight") / block_weight).alias("inside_blocks"),
    )
    joined = lookup(
        members,
        broadcast_if_small(materialize(layouts.filter("outside_blocks > 0"))),
        ["group"],
        "inner",
    )
    num_outside = col("outside_blocks")
    num_inside = col("inside_blocks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    block = when(in_largest, num_outside + pmod(node_hash, num_inside)).otherwise(
        pmod(node_hash, num_outside)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_outside).otherwise(num_outside + num_inside) - 1
    )
    replicated = joined.withColumn(
        "partner", explode(array_remove(paired_blocks, block))
    )
    tile = least(block, "partner") * (num_outside + num_inside) + greatest(
        block, "partner"
    )
    return replicated.select(
        *members.columns, in_largest.alias("is_inside"), tile.alias("tile")
    )


def find_edges_within_groups(
    members: DataFrame, predicate: EdgePredicate, weight: Column, block_weight: int
) -> DataFrame:
    """Return `EDGES_SCHEMA` edges connecting all members of a `group` that differ in `component` and satisfy `predicate`.

    A tile's total weight is about twice `block_weight`. Each tile emits at most one edge per member,
    because it skips pairs that it has already connected.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("is_inside").combine_chunks()
        node = tile["node"].to_numpy()
        component = tile["component"].to_numpy()
        find_matches = predicate(tile)
        label = np.arange(len(tile))
        for row in np.flatnonzero(~tile["is_inside"].to_numpy()):
            rest = slice(row + 1, None)
            candidates = (
                row
                + 1
                + np.flatnonzero(
                    (component[rest] != component[row]) & (label[rest] != label[row])
                )
            )
            if len(candidates) and len(matches := find_matches(row, candidates)):
                should_merge = np.zeros(len(tile), bool)
                should_merge[label[matches]] = True
                label[should_merge[label]] = label[row]
        return _make_edges_table(node, node[label])

    # An explicit partition count prevents AQE coalescing: tiles can be small but expensive to process.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _build_block_pairs(members, weight, block_weight).repartition(
        num_partitions, "group", "tile"
    )
    return tiles.groupBy("group", "tile").applyInArrow(find_tile_edges, EDGES_SCHEMA)
