"""SentencePiece BPE encoding and decoding, with merges vectorized across words in numpy.

The `sentencepiece` library is only used to load the model file. Results match its `encode` and
`decode`. Rows are processed independently, so row ids, ties and duplicates have no effect. A null
text is treated as empty and yields no tokens, and a null token list decodes to an empty string.
Texts are never truncated. Output columns overwrite existing columns of the same name.
"""

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from wardlake.llm.arrays import (
    to_list_array,
    split_bytes,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    run_starts,
)
from wardlake.llm.tasks import iter_blocks, map_texts, cache_per_worker
from wardlake.llm.words import CODE_POINTS, WordCache, code_points, concat_per_text
from wardlake.sources.storage import Location

SPACE_MARKER = "▁"

_NO_PAIR = np.iinfo(np.int32).max
_UNKNOWN, _MERGED_AWAY = -1, -2
_MAX_VECTORIZED_WORD_LENGTH = 256
_IDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: piece ids and scores, byte fallback ids, and the surface form of each id."""

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a `.model` file. It must be a BPE model with byte fallback and no normalization."""
    processor = SentencePieceProcessor(model_proto=Location(spark, path).read_bytes())
    all_ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    surfaces = {id_: bytes([value]) for value, id_ in enumerate(byte_ids)}
    special_ids = (
        id_ for id_ in all_ids if processor.is_control(id_) or processor.is_unknown(id_)
    )
    surfaces |= {id_: processor.decode([id_]).encode() for id_ in special_ids}
    piece_to_id = {
        processor.id_to_piece(id_).replace(SPACE_MARKER, " "): id_
        for id_ in all_ids
        if id_ not in surfaces
    }
    surfaces |= {id_: piece.encode() for piece, id_ in piece_to_id.items()}
    model = PieceModel(
        piece_to_id,
        list(map(processor.get_score, all_ids)),
        byte_ids,
        [surfaces[id_] for id_ in all_ids],
    )
    sample_text = "  Unmistakably ﬁne\tＡ́ tokenisation,  1024 times over "
    if (
        not all(map(processor.is_byte, byte_ids))
        or any(
            " " in piece.lstrip(" ") or not piece_to_id.keys() >= set(piece)
            for piece in piece_to_id
        )
        or PieceCodec(model).encode(pa.array([sample_text])).to_pylist()
        != [processor.encode(sample_text)]
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback, word-bound pieces and no normalisation."
        )
    return model


class _MergeTable:
    """BPE merge rules, mapping pairs of adjacent pieces to a rank and merged id. Equal scores share a rank."""

    def __init__(self, model: PieceModel):
        piece_to_id = model.ids
        self._width = len(model.scores) + 1
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1].tolist()
        self._by_pair = {
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]]): (ranks[id_], id_)
            for piece, id_ in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        rows = sorted(
            (left * self._width + right, *merge)
            for (left, right), merge in self._by_pair.items()
        )
        self._keys, self._ranks, self._results = np.array(
            [*rows, (self._width**2, _NO_PAIR, _UNKNOWN)]
        ).T.copy()

    def apply(self, symbols: np.ndarray, word_offsets: np.ndarray) -> None:
        """Apply merges in place within each word until none remain. A merged piece replaces its left symbol."""
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        self._merge_in_passes(
            symbols,
            concat_ranges(starts[is_short], lengths[is_short]),
            np.repeat(starts[is_short], lengths[is_short]),
        )
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            symbols[start : start + length] = self._merge_from_heap(
                symbols[start : start + length].tolist()
            )

    def _merge_in_passes(
        self, symbols: np.ndarray, active: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """On each pass, merge every word's leftmost best-ranked pair and compact `active` to the unfinished words."""
        while len(active):
            pair_keys = symbols[active[:-1]] * self._width + symbols[active[1:]]
            rule_indices = np.searchsorted(self._keys, pair_keys)
            is_mergeable = (self._keys[rule_indices] == pair_keys) & (
                word_ids[:-1] == word_ids[1:]
            )
            ranks = np.append(
                np.where(is_mergeable, self._ranks[rule_indices], _NO_PAIR), _NO_PAIR
            )
            starts = run_starts(word_ids)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), starts
            )
            has_merge = best_pairs >> 32 != _NO_PAIR
            left = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[active[left]], symbols[active[left + 1]] = (
                self._results[rule_indices[left]],
                _MERGED_AWAY,
            )
            keep_mask = np.repeat(has_merge, np.diff(starts, append=len(active)))
            keep_mask[left + 1] = False
            active = active[keep_mask]
            word_ids = word_ids[keep_mask]

    def _merge_from_heap(self, word: list[int]) -> list[int]:
        """Apply the same merges to one very long word using a heap, as one pass per merge would take quadratic time."""
        symbols = [_UNKNOWN, *word, _UNKNOWN]
        prev_index = list(range(-1, len(word) + 1))
        next_index = list(range(1, len(word) + 3))
        heap = []

        def push_candidate(left: int) -> None:
            if merge := self._by_pair.get((symbols[left], symbols[next_index[left]])):
                heapq.heappush(heap, (merge[0], left, merge[1]))

        for left in range(1, len(word)):
            push_candidate(left)
        while heap:
            rank, left, merged_id = heapq.heappop(heap)
            right = next_index[left]
            if self._by_pair.get((symbols[left], symbols[right])) == (rank, merged_id):
                symbols[left], symbols[right] = merged_id, _MERGED_AWAY
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols[1:-1]


class PieceCodec:
    """Per-worker encoder and decoder for blocks of Arrow data."""

    def __init__(self, model: PieceModel):
        self._merges = _MergeTable(model)
        self._byte_ids = np.array(model.byte_ids)
        code_point_to_id = {
            ord(piece): id_ for piece, id_ in model.ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(CODE_POINTS, _UNKNOWN, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._ends_word = np.append(
            self._character_ids[:128] == _UNKNOWN, np.zeros(128, bool)
        )
        self._word_ids = WordCache(self._encode_words, pa.list_(pa.int32()))
        # The second half of `_surfaces` is used for a text's first piece, to strip the prefix space added by encoding.
        stripped_surfaces = {
            id_: piece.removeprefix(" ").encode() for piece, id_ in model.ids.items()
        }
        self._surfaces = pa.array(
            model.surfaces
            + [stripped_surfaces.get(*entry) for entry in enumerate(model.surfaces)]
        )
        self._is_visible = np.array(list(map(bool, model.surfaces)))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        content, text_offsets = raw_bytes(
            pc.if_else(pc.equal(texts, ""), "", prefixed_texts)
        )
        is_space = content == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | self._ends_word[content[:-1]]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return concat_per_text(
            self._word_ids(split_bytes(content, boundaries, pa.string())),
            np.searchsorted(boundaries, text_offsets),
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        content, byte_offsets = raw_bytes(words)
        char_starts = np.flatnonzero(content & 0xC0 != 0x80)
        symbols = self._character_ids[code_points(content.tobytes().decode())].astype(
            np.int64
        )
        self._merges.apply(symbols, np.searchsorted(char_starts, byte_offsets))
        is_byte_fallback = np.repeat(
            symbols == _UNKNOWN, np.diff(char_starts, append=len(content))
        )
        ids_by_byte = np.full(len(content), _MERGED_AWAY, np.int32)
        ids_by_byte[char_starts] = symbols
        ids_by_byte[is_byte_fallback] = self._byte_ids[content[is_byte_fallback]]
        return to_list_array(
            lengths_to_offsets(ids_by_byte >= 0)[byte_offsets],
            ids_by_byte[ids_by_byte >= 0],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(list_lengths(id_lists))
        vocab_size = len(self._is_visible)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Token ids must lie between 0 and {vocab_size - 1}.")
        is_visible = self._is_visible[ids]
        # Bytes on either side of a control token must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        byte_segments = pc.binary_join(
            to_list_array(boundaries, self._surfaces.take(ids)), b""
        ).to_pylist()
        text_segments = pa.array(map(_decode_utf8, byte_segments), pa.string())
        return pc.binary_join(
            to_list_array(np.searchsorted(boundaries, offsets), text_segments), ""
        )

    def round_trip(self, texts: pa.StringArray) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """Add a `token_ids` column, without BOS or EOS tokens."""
    token_ids = map_texts(
        docs.sparkSession, lambda: PieceCodec(model).encode, text_column, "array<int>"
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the token ids into a `decoded` text column. An out-of-vocabulary id fails the job."""
    get_codec = cache_per_worker(df.sparkSession, partial(PieceCodec, model))

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in iter_blocks(list_lengths(id_lists), _IDS_PER_BLOCK):
                yield get_codec().decode(id_lists[block])

    return df.withColumn("decoded", decode_batches(ids_column))


def round_trip(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` and their `decoded` text in a single pass through Python."""
    return_type = "struct<token_ids: array<int>, decoded: string>"
    result = map_texts(
        docs.sparkSession,
        lambda: PieceCodec(model).round_trip,
        text_column,
        return_type,
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
