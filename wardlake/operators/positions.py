"""Late materialization: select wide rows using a few columns, then read the full rows without shuffling them.

Selected row positions are stored in bitmaps at one bit per row, so they can be broadcast even when the keys are far
too large to be. Rows must map one-to-one to a Parquet scan, with only filters and projections applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    shiftright,
    substring,
)

from wardlake.operators.joins import broadcast_if_small
from wardlake.sources.scratch import materialize

_FILE = "_position_file"
_BLOCK = "_position_block"
_BIT = "_position_bit"
_BITMAP = "_position_bitmap"
POSITION_COLUMNS = (_FILE, _BLOCK, _BIT)


def with_position(df: DataFrame) -> DataFrame:
    """Add the `POSITION_COLUMNS`, which are stable across reads."""
    metadata = df.metadataColumn("_metadata")
    row_number = metadata["row_index"] + 1
    return df.withColumns(
        {
            _FILE: metadata["file_path"],
            _BLOCK: bitmap_bucket_number(row_number),
            _BIT: bitmap_bit_position(row_number),
        }
    )


def store_positions(
    selected_df: DataFrame, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize row positions as bitmaps, grouped by `label_cols`, which should have low cardinality."""
    return materialize(
        selected_df.groupBy(_BLOCK, _FILE, *label_cols).agg(
            bitmap_construct_agg(_BIT).alias(_BITMAP)
        )
    )


def filter_by_positions(
    df: DataFrame, bitmaps: DataFrame, keep_position: bool = False
) -> DataFrame:
    """Return the rows whose positions are set in `bitmaps`, with their label columns appended."""
    byte = substring(_BITMAP, shiftright(_BIT, 3).cast("int") + 1, 1)
    is_set = (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), (col(_BIT) % 8).cast("int")) == 1
    )
    matched = (
        with_position(df)
        .join(broadcast_if_small(bitmaps), [_FILE, _BLOCK])
        .filter(is_set)
        .drop(_BITMAP)
    )
    return matched if keep_position else matched.drop(*POSITION_COLUMNS)
