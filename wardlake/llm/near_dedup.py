"""Cluster near-duplicate documents with b-bit MinHash, without enumerating all pairs in an LSH bucket.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a band are candidates. Each is compared with the bucket's minimum node, first by
   signature and then by exact Jaccard similarity. This connects most of a duplicate cluster in linear time.
3. Buckets that still span several components are searched in tiles, using signatures only. Nodes with high
   enough estimated similarity form candidate groups, which are searched in tiles by exact Jaccard similarity.

Every candidate pair is therefore either compared or already connected, and bucket sizes are not capped.

Null texts and texts without words have no shingles and never match. Texts are never truncated. Null ids
rank last when choosing the document to keep, and identical rows that contain words are deduplicated to
exactly one. Other columns are ignored, regardless of their names.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from wardlake.llm.links import (
    EDGES_SCHEMA,
    components,
    find_edges_within_groups,
    with_component,
)
from wardlake.llm.minhash import SKETCH_SCHEMA, MinHashScheme
from wardlake.llm.rows import (
    ROW_KEY_COLUMNS,
    build_row_key,
    filter_kept_documents,
    materialize_with_row_ids,
    text_or_empty,
)
from wardlake.llm.tasks import Batches, iter_blocks, map_texts
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize

BLOCK_NODES = 1024

_SHINGLES_PER_NODE = 512
_BLOCK_BYTES = 1 << 20
_SKETCHES_PER_BATCH = 4096


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_block(block: pa.StringArray) -> pa.StructArray:
        batch_starts = range(0, len(block), _SKETCHES_PER_BATCH)
        return pa.concat_arrays(
            [
                scheme.sketch(block[start : start + _SKETCHES_PER_BATCH])
                for start in batch_starts
            ]
        )

    sketch_col = map_texts(
        texts.sparkSession, lambda: sketch_block, "text", SKETCH_SCHEMA, _BLOCK_BYTES
    )
    return materialize_with_row_ids(
        texts.select(*ROW_KEY_COLUMNS, sketch_col.alias("sketch")).select(
            *ROW_KEY_COLUMNS, "sketch.*"
        )
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, represented by the document with the smallest id (`claim`)."""
    representative = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY_COLUMNS, "row")
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    by_set_key = sketches.filter("n_shingles > 0").groupBy("set_key")
    nodes = by_set_key.agg(
        F.min(representative).alias("claim"), count("*").alias("copies"), *sketch_aggs
    )
    return materialize(nodes.withColumn("node", col("claim.row")))


def _buckets(nodes: DataFrame) -> DataFrame:
    """Return a (group, node, least) row for each member of an LSH bucket other than its minimum node."""
    bands = nodes.select("node", explode("bands").alias("group"))
    shared_bands = (
        bands.groupBy("group")
        .agg(F.min("node").alias("least"), count("*").alias("size"))
        .filter("size > 1")
    )
    joined = lookup(
        bands,
        broadcast_if_small(materialize(shared_bands.drop("size"))),
        ["group"],
        "inner",
    )
    return materialize(joined.filter("node != least"))


def _join_node_texts(
    target_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add the signature, shingle count and text to rows with distinct nodes, scanning the documents once."""
    node_attrs = nodes.select(
        "node",
        "signature",
        "n_shingles",
        *(f"claim.{name}" for name in ROW_KEY_COLUMNS),
    )
    joined = lookup(
        texts,
        broadcast_if_small(materialize(target_nodes.join(node_attrs, "node"))),
        ROW_KEY_COLUMNS,
        "inner",
    )
    return materialize(joined.drop(*ROW_KEY_COLUMNS).dropDuplicates(["node"]))


def _join_pair_values(
    pairs: DataFrame, nodes: DataFrame, value_column: str
) -> DataFrame:
    """Join `value_column` onto each pair, as `ours` for `node` and `theirs` for `least`."""
    min_node_values = nodes.select(
        col("node").alias("least"), col(value_column).alias("theirs")
    )
    return lookup(
        pairs.join(nodes.select("node", col(value_column).alias("ours")), "node"),
        min_node_values,
        ["least"],
        "inner",
    )


def _verify_candidate_pairs(scheme: MinHashScheme, batches: Batches) -> Batches:
    for batch in batches:
        pair_bytes = pc.add(
            pc.binary_length(batch["ours"]), pc.binary_length(batch["theirs"])
        ).to_numpy()
        for block in iter_blocks(pair_bytes, _BLOCK_BYTES):
            left_sets, right_sets = (
                scheme.shingle_sets(batch[side][block].cast(pa.string()))
                for side in ("ours", "theirs")
            )
            is_match = np.concatenate(
                [
                    scheme.are_linked(left, [right])
                    for left, right in zip(left_sets, right_sets, strict=True)
                ]
            )
            yield batch[block].select(["node", "least"]).filter(is_match)


def _find_edges_to_min_node(
    buckets: DataFrame, nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    pairs = _join_pair_values(
        buckets.select("node", "least").distinct(), nodes, "signature"
    )
    is_candidate = (
        scheme.estimate(col("ours"), col("theirs")) >= scheme.least_estimate()
    )
    candidates = materialize(pairs.filter(is_candidate).select("node", "least"))
    node_texts = _join_node_texts(
        candidates.select(explode(array("node", "least")).alias("node")).distinct(),
        nodes,
        texts,
    )
    return _join_pair_values(candidates, node_texts, "text").mapInArrow(
        partial(_verify_candidate_pairs, scheme), EDGES_SCHEMA
    )


def _signature_predicate(scheme: MinHashScheme, least_estimate: float, tile: pa.Table):
    signatures = (
        pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1).T.copy()
    )

    def filter_by_signature(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            scheme.estimates(signatures[:, row], signatures.take(candidates, axis=1))
            >= least_estimate
        ]

    return filter_by_signature


def _exact_jaccard_predicate(
    scheme: MinHashScheme, least_estimate: float, tile: pa.Table
):
    filter_by_signature = _signature_predicate(scheme, least_estimate, tile)
    shingles = scheme.shingle_sets(tile["text"].combine_chunks().cast(pa.string()))

    def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_signature(row, candidates)
        return (
            candidates[
                scheme.are_linked(shingles[row], [shingles[i] for i in candidates])
            ]
            if len(candidates)
            else candidates
        )

    return filter_by_jaccard


def _find_remaining_edges(
    buckets: DataFrame,
    known_components: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    block_nodes: int,
) -> DataFrame:
    """Find edges between `known_components` within each bucket. Each bucket's minimum node was already compared."""
    signature_predicate = partial(_signature_predicate, scheme, scheme.least_estimate())
    jaccard_predicate = partial(
        _exact_jaccard_predicate, scheme, scheme.least_estimate()
    )
    members = materialize(
        with_component(buckets, known_components).join(
            nodes.select("node", "signature"), "node"
        )
    )
    candidate_groups = components(
        find_edges_within_groups(members, signature_predicate, lit(1), block_nodes)
    )
    candidates = candidate_groups.select(
        explode(array("node", "least")).alias("node"), col("least").alias("group")
    )
    members = _join_node_texts(
        with_component(candidates.distinct(), known_components), nodes, texts
    )
    return find_edges_within_groups(
        members,
        jaccard_predicate,
        1 + col("n_shingles") / _SHINGLES_PER_NODE,
        block_nodes,
    )


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_nodes: int = BLOCK_NODES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id, kept, component_size and text_key.

    `component_id` is the smallest id in the connected component, and that document is marked as `kept`.
    `block_nodes` limits the work per task and does not affect the result.
    """
    texts = docs.select(
        *build_row_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    sketches = _compute_sketches(texts, scheme)
    nodes = _build_nodes(sketches)
    buckets = _buckets(nodes)
    known_components = components(
        _find_edges_to_min_node(buckets, nodes, texts, scheme)
    )
    remaining_edges = _find_remaining_edges(
        buckets.drop("least"), known_components, nodes, texts, scheme, block_nodes
    )
    final_components = components(known_components.unionByName(remaining_edges))
    clustered_nodes = with_component(
        nodes.select("node", "set_key", "claim", "copies"), final_components
    )
    representatives = clustered_nodes.groupBy("component").agg(
        F.min("claim").alias("winner"), F.sum("copies").alias("size")
    )
    duplicate_sets = lookup(
        clustered_nodes, representatives.filter("size > 1"), ["component"], "inner"
    ).select(
        "set_key",
        "size",
        col("winner.doc_id").alias("winner_id"),
        col("winner.row").alias("winner_row"),
    )
    is_singleton = col("size").isNull()
    return lookup(
        sketches, broadcast_if_small(materialize(duplicate_sets)), ["set_key"]
    ).select(
        "doc_id",
        "n_shingles",
        when(is_singleton, col("doc_id"))
        .otherwise(col("winner_id"))
        .alias("component_id"),
        (is_singleton | (col("row") == col("winner_row"))).alias("kept"),
        coalesce("size", lit(1)).alias("component_size"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, unchanged."""
    dedup_results = find_near_duplicates(
        docs, scheme, id_column=id_column, text_column=text_column
    )
    return filter_kept_documents(
        docs,
        build_row_key(id_column, text_column),
        dedup_results.filter("component_size > 1"),
    )
