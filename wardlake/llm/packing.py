"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

Implements vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011). Examples are first split into pieces that fit an empty sequence; those that already fit are
not split. The pieces are randomly partitioned into pools of bounded size, which are packed in parallel.

A null text is treated as empty and yields one piece containing the EOS token. An example without tokens
yields no pieces. Rows with null or duplicate ids are packed normally, and ties are broken deterministically.
Splitting ignores other columns. Sequence assignment preserves them, but overwrites `sequence_id` and `offset`.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from wardlake.llm.rows import materialize_with_row_ids, text_or_empty, flatten_struct
from wardlake.llm.tasks import (
    Batches,
    iter_blocks,
    limit_arrow_batch_size,
    cache_per_worker,
    iter_text_blocks,
)
from wardlake.llm.tokens import TOKEN_IDS_TYPE, DocumentEncoder, Vocabulary, checksum
from wardlake.operators.ordered import number_rows

POOL_PIECES = 8192

PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids_crc32"],
        pa.int64(),
    )
    | {"token_ids": TOKEN_IDS_TYPE, "loss_mask": pa.list_(pa.bool_())}
)

_IDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be 1 or more.")


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    loss_mask: np.ndarray | None,
    limits: SequenceLimits,
) -> pa.RecordBatch:
    """Split each example into the longest pieces within `limits`. Without a mask, all tokens contribute to the loss."""
    cumulative_loss_tokens = (
        np.arange(len(token_ids) + 1)
        if loss_mask is None
        else lengths_to_offsets(loss_mask)
    )
    boundaries = [0]
    for end in offsets[1:].tolist():
        while boundaries[-1] < end:
            loss_end = (
                cumulative_loss_tokens.searchsorted(
                    cumulative_loss_tokens[boundaries[-1]] + limits.loss_tokens, "right"
                )
                - 1
            )
            boundaries.append(min(end, boundaries[-1] + limits.tokens, int(loss_end)))
    boundaries = np.array(boundaries)
    example_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    columns = {
        "doc_id": doc_ids.take(example_indices),
        "start": boundaries[:-1] - offsets[example_indices],
        "length": np.diff(boundaries),
        "loss_tokens": np.diff(cumulative_loss_tokens[boundaries]),
        "doc_tokens": np.diff(offsets)[example_indices],
        "ids_crc32": [
            checksum(token_ids[start:end])
            for start, end in zip(boundaries[:-1], boundaries[1:], strict=True)
        ],
        "token_ids": to_list_array(boundaries, token_ids),
        "loss_mask": (
            [None] * len(example_indices)
            if loss_mask is None
            else to_list_array(boundaries, loss_mask)
        ),
    }
    return pa.record_batch(columns, schema=PIECES_SCHEMA)


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts and split them into `PIECES_SCHEMA` rows. `loss_mask` is null: all tokens are loss tokens."""
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(DocumentEncoder, vocabulary.definition, vocabulary.end_id),
    )

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    *get_encoder()(batch["text"][block].cast(pa.string())),
                    None,
                    limits,
                )

    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(split_batches, from_arrow_schema(PIECES_SCHEMA))


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
    mask_column: str = "loss_mask",
) -> DataFrame:
    """Split tokenized examples, such as prompt-response pairs, into `PIECES_SCHEMA` rows.

    The mask is true for each token that contributes to the loss, and defaults to true where it is null or too short.
    Null token ids are dropped.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block in iter_blocks(list_lengths(batch["tokens"]), _IDS_PER_BLOCK):
                tokens = batch["tokens"][block]
                token_ids, loss_mask = (
                    field.to_numpy(zero_copy_only=False)
                    for field in tokens.flatten().flatten()
                )
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    token_ids,
                    lengths_to_offsets(list_lengths(tokens)),
                    loss_mask,
                    limits,
                )

    limit_arrow_batch_size(examples.sparkSession)
    tokens = zip_with(
        col(ids_column).cast("array<int>"),
        coalesce(col(mask_column).cast("array<boolean>"), array()),
        lambda id_, is_loss_token: struct(
            id_.alias("id"), coalesce(is_loss_token, lit(True)).alias("bears_loss")
        ),
    )
    non_null_tokens = F.filter(tokens, lambda token: token["id"].isNotNull())
    tokens_df = examples.select(
        col(id_column).cast("bigint").alias("doc_id"), non_null_tokens.alias("tokens")
    )
    return tokens_df.mapInArrow(split_batches, from_arrow_schema(PIECES_SCHEMA))


def pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence.

    Sequences are filled one at a time, greedily picking the piece that fits and whose demand has the largest
    dot product with the remaining capacity. Both vectors are normalized by the limits, and each dimension is
    weighted by the pool's mean demand for it, so the tightest limits dominate the choice.
    """
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    if (demands > capacity).any():
        raise ValueError(
            f"A piece exceeds {limits}; cut the examples under the same limits."
        )
    group_demands, piece_groups, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(piece_groups.ravel(), kind="stable")
    queue_heads = lengths_to_offsets(pending_counts)
    weighted_demands = (
        group_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    group_lengths, _, group_loss_tokens = group_demands.T.copy()
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    current_sequence = 0
    free_capacity = capacity.copy()
    num_unassigned = len(lengths)
    while num_unassigned:
        num_candidates = (
            group_lengths.searchsorted(free_capacity[0], "right")
            if free_capacity[1]
            else 0
        )
        fits = (pending_counts[:num_candidates] > 0) & (
            group_loss_tokens[:num_candidates] <= free_capacity[2]
        )
        if not fits.any():
            current_sequence = current_sequence + 1
            free_capacity = capacity.copy()
            continue
        best_group = np.where(
            fits, weighted_demands[:num_candidates] @ free_capacity, -1
        ).argmax()
        piece = queue[queue_heads[best_group]]
        sequence_ids[piece], offsets[piece] = (
            current_sequence,
            limits.tokens - free_capacity[0],
        )
        free_capacity -= group_demands[best_group]
        pending_counts[best_group] -= 1
        queue_heads[best_group] += 1
        num_unassigned -= 1
    return sequence_ids, offsets


def assign_sequences(
    pieces: DataFrame,
    limits: SequenceLimits,
    seed: int = 0,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add each piece's `sequence_id` (unique per sequence but not consecutive) and `offset` within that sequence.

    Only piece sizes are shuffled into the pools. The result is independent of the input partitioning.
    """

    def pack_group(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("position")
        sequence_ids, offsets = pack_pool(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": key[0].as_py() * pool_pieces + sequence_ids,
                "offset": offsets,
            }
        )

    shuffle_key = xxhash64(
        lit(seed), "doc_id", "start", "ids_crc32", "loss_tokens"
    ).alias("draw")
    materialized = materialize_with_row_ids(
        pieces.select(struct("*").alias("piece"), "length", "loss_tokens", shuffle_key)
    )
    num_pieces = max(materialized.count(), 1)
    pool_size = -(-num_pieces // -(-num_pieces // pool_pieces))
    shuffled = number_rows(materialized.drop("piece"), ["draw", "row"]).drop("draw")
    pools = shuffled.withColumn(
        "pool", call_function("div", col("position") - 1, lit(pool_size))
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    assigned_pieces = materialized.select("row", "piece").join(assignments, "row")
    return flatten_struct(
        assigned_pieces,
        "piece",
        {"sequence_id": col("sequence_id"), "offset": col("offset")},
    )


def assemble_sequences(
    assigned_pieces: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with segments in order and `token_ids` and `loss_mask` padded to the token limit."""
    loss_mask = coalesce(
        "loss_mask", array_repeat(lit(True), col("length").cast("int"))
    ).alias("loss_mask")
    segments = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids", loss_mask))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        segments.alias("segments"),
        (limits.tokens - F.sum("length")).cast("int").alias("padding"),
    )
    return sequences.select(
        "sequence_id",
        concat(
            flatten("segments.token_ids"), array_repeat(lit(pad_id), "padding")
        ).alias("token_ids"),
        concat(
            flatten("segments.loss_mask"), array_repeat(lit(False), "padding")
        ).alias("loss_mask"),
        col("segments.length").alias("segment_lengths"),
        col("segments.doc_id").alias("doc_ids"),
    )
