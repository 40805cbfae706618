"""Tests for selecting rows by their position in the source file."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, nullif

from tests.helpers import assert_rows_equal, get_executed_plan
from wardlake.operators.positions import (
    store_positions,
    filter_by_positions,
    with_position,
)


def test_filter_by_positions_across_bitmaps_row_groups_and_same_named_files(
    spark, tmp_path
):
    folders = [tmp_path / "with space", tmp_path / "100%"]
    for i, folder in enumerate(folders):
        folder.mkdir()
        ids = pa.table({"id": range(i * 70_001, (i + 1) * 70_001)})
        pq.write_table(ids, folder / "part.parquet", row_group_size=9_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    source_df = session.read.parquet(*map(str, folders))

    def filter_and_label(df):
        return df.filter("id % 7 != 3").withColumn(
            "label", nullif(col("id") % 3, lit(0))
        )

    result_df = filter_by_positions(
        source_df,
        store_positions(filter_and_label(with_position(source_df)), ["label"]),
    )
    assert_rows_equal(result_df, filter_and_label(source_df))
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert_rows_equal(
        filter_by_positions(
            source_df, store_positions(with_position(source_df).filter("id < 0"))
        ),
        [],
    )
