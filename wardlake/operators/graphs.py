"""Traverse graphs of arbitrary depth in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from wardlake.operators.frames import union_all
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import materialize, scratch_folder, materialize_in


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node, given unique (node, parent, is_root) rows.

    Returns (node, status, root, hops). The status is `rooted`, `broken` for a path that ends
    without reaching a root, or `loop`; root and hops are set only for rooted nodes.

    Uses pointer jumping: each iteration joins every active path to the path starting at its endpoint,
    doubling its length. A terminating chain has a node at every distance from its end, so once an
    iteration finishes no path, all remaining paths lead into cycles.
    """
    is_root = col("is_root")
    status = col("status")
    paths = materialize(
        nodes.select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("at"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
            when(is_root, "rooted")
            .when(col("parent").isNull(), "broken")
            .alias("status"),
        )
    )
    finished = [paths.filter(status.isNotNull())]
    active = paths.filter(status.isNull())
    previous_count = None
    active_count = active.count()
    while active_count not in (0, previous_count):
        extended = _extend_walks(active, paths)
        newly_finished = extended.filter(status.isNotNull())
        active = extended.filter(status.isNull())
        finished.append(newly_finished)
        # Each path now ends at another's previous endpoint, so an iteration needs only the paths the last one used.
        suffixes = newly_finished.select(
            col("via").alias("node"), "at", col("via_hops").alias("hops"), "status"
        )
        paths = union_all([extended, suffixes.distinct()])
        previous_count = active_count
        active_count = active.count()
    is_rooted = status == "rooted"
    return union_all([*finished, active.withColumn("status", lit("loop"))]).select(
        "node",
        "status",
        when(is_rooted, col("at")).alias("root"),
        when(is_rooted, col("hops")).alias("hops"),
    )


def _extend_walks(active: DataFrame, paths: DataFrame) -> DataFrame:
    suffixes = paths.select(
        col("node").alias("at"), struct("at", "hops", "status").alias("onward")
    )
    return materialize(
        lookup(active, suffixes, ["at"]).select(
            "node",
            "onward.at",
            (col("hops") + col("onward.hops")).alias("hops"),
            when(col("onward").isNull(), "broken")
            .otherwise(col("onward.status"))
            .alias("status"),
            col("at").alias("via"),
            col("onward.hops").alias("via_hops"),
        )
    )


def link_to_min_node(
    members: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Add each group's minimum node as `least`, and drop that node's own rows.

    These links connect a group with one edge per member instead of one per pair.
    """
    groups = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("least"), count("*").alias("_members")
    )
    multi_member_groups = groups.filter("_members > 1").drop("_members")
    return lookup(members, multi_member_groups, group_cols, "inner").filter(
        col(node_col) != col("least")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the minimum node of their component, given (node, least) edges with least < node.

    The minimum nodes themselves get no row. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
    of edges never grows, and no step collects a node's full adjacency list.
    """
    checkpoint_dir = scratch_folder(edges.sparkSession)
    edges = materialize_in(checkpoint_dir, edges.select("node", "least").distinct())
    while not _is_star_forest(edges):
        previous_dir = checkpoint_dir
        checkpoint_dir = scratch_folder(edges.sparkSession)
        edges = materialize_in(checkpoint_dir, _small_star(_large_star(edges)))
        previous_dir.discard()
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("least").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "least")
    new_edges = lookup(edges, min_neighbours, ["least"]).select(
        "node", coalesce("lowest", "least").alias("least")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("least") == col("lowest"), col("node")).otherwise(
        col("least")
    )
    edges_with_min = lookup(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.select(
        source_node.alias("node"), col("lowest").alias("least")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf attached to exactly one centre."""
    endpoints = edges.select(
        posexplode(array("node", "least")).alias("is_centre", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (count_if(col("is_centre") == 0) + F.max("is_centre")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
