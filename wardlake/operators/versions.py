"""Deduplication, change detection and history tracking for versioned records.

Throughout this module, key comparisons are null-safe, and `order_by` lists the columns that rank a key's
versions: the highest value is the latest, and nulls rank lowest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardlake.functions.columns import first_matching_label, matching_names
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.ordered import GREATEST, LEAST, SLICE_COLUMN, Ordering
from wardlake.sources.scratch import materialize


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest record for each key, with all its columns.

    Spark plans a first-row filter as a window group limit on both sides of the shuffle. Each task therefore
    emits one row per key, no matter how many versions of a hot key it reads.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    return (
        df.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def classify_merge_actions(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `action` that upserting `changes` into `target` takes for each key. Both may have duplicate keys.

    A key is `inserted`, `untouched`, `updated` if its change is newer than the target, or `kept` if it is not.
    """
    sides = (
        side.select(*keys, struct(*order_by).alias(name))
        for name, side in (("_old", target), ("_new", changes))
    )
    old, new = F.max("_old"), F.max("_new")
    action = first_matching_label(
        {"inserted": old.isNull(), "untouched": new.isNull(), "updated": new > old},
        "kept",
    )
    return union_all(sides).groupBy(*keys).agg(action.alias("action"))


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the change data feed between two snapshots of a keyed table.

    `change_type` is `insert`, `delete`, or the pair `update_preimage` and `update_postimage`.
    """
    left = old_df.select(
        struct(*keys).alias("_key"), struct(*new_df.columns).alias("_old")
    )
    right = new_df.select(
        struct(*keys).alias("_key"), struct(*new_df.columns).alias("_new")
    )
    before, after = col("_old"), col("_new")

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("_image"))

    change_events = (
        when(before.isNull(), array(build_change("insert", after)))
        .when(after.isNull(), array(build_change("delete", before)))
        .otherwise(
            array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            )
        )
    )
    changed_rows = left.join(right, "_key", "full").filter(~before.eqNullSafe(after))
    return changed_rows.select(inline(change_events)).select("change_type", "_image.*")


def build_scd2_history(
    states: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Build SCD Type 2 history with `valid_from` and `valid_to` from one row per key and sequence value.

    A row starts a new version unless it matches the previous row on all but the `ignored` columns.
    The current version has a null `valid_to`.
    """
    data_cols = [name for name in states.columns if name != sequence_col]
    ordering = Ordering(keys, [sequence_col])
    tracked_values = struct(*(name for name in data_cols if name not in ignored))
    state = struct(sequence_col, tracked_values.alias("_content"))
    with_previous = ordering.before(
        ordering.slice(states), "_previous", GREATEST, state
    )
    changed_rows = with_previous.filter(
        ~tracked_values.eqNullSafe(col("_previous._content"))
    )
    history = ordering.after(
        changed_rows.drop("_previous"), "valid_to", LEAST, col(sequence_col)
    )
    return history.select(*data_cols, col(sequence_col).alias("valid_from"), "valid_to")


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `known`, a struct with the latest state of each row's key as of the row's arrival.

    Rows and states are unioned into one timeline and the latest state is forward-filled, avoiding a range join.
    """
    ranked_state = struct(struct(*order_by).alias("rank"), struct("*").alias("state"))
    packed_rows = df.select(*keys, arrival_col, struct("*").alias("_row"))
    timeline = union_all(
        [states.select(*keys, arrival_col, ranked_state.alias("_state")), packed_rows]
    )
    ordering = Ordering(keys, [arrival_col, when(isnotnull("_row"), xxhash64("_row"))])
    forward_filled = ordering.before(
        ordering.slice(timeline), "_known", GREATEST, col("_state")
    )
    return forward_filled.filter(isnotnull("_row")).select(
        "_row.*", col("_known.state").alias("known")
    )


def find_late_arrivals(
    df: DataFrame, keys: Sequence[str], arrival_col: str, sequence_col: str, id_col: str
) -> DataFrame:
    """Return rows that arrived after a newer version of their key, with that version's sequence as `newest_known`.

    Rows that arrived together are sorted oldest first, so they are never late relative to each other.
    """
    ordering = Ordering(keys, [arrival_col, sequence_col, id_col])
    with_max_sequence = ordering.before(
        ordering.slice(df), "newest_known", GREATEST, col(sequence_col)
    )
    return with_max_sequence.filter(col("newest_known") > col(sequence_col)).drop(
        SLICE_COLUMN
    )


def classify_upsert_effects(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    order_by: Sequence[str],
    data_cols: Sequence[str],
) -> DataFrame:
    """Classify the upsert `effect` for each key and arrival as `inserted`, `outdated`, `resent` or `updated`."""
    version = struct(
        struct(*order_by).alias("rank"), struct(*data_cols).alias("content")
    )
    latest_per_arrival = get_latest_records(df, [*keys, arrival_col], order_by).select(
        *keys, arrival_col, version.alias("_new")
    )
    ordering = Ordering(keys, [arrival_col])
    incoming, existing = col("_new"), col("_held")
    effects = {
        "inserted": existing.isNull(),
        "outdated": incoming["rank"] < existing["rank"],
        "resent": incoming["content"] == existing["content"],
    }
    with_existing = ordering.before(
        ordering.slice(latest_per_arrival), "_held", GREATEST, incoming
    )
    return with_existing.select(
        *keys, arrival_col, first_matching_label(effects, "updated").alias("effect")
    )


def find_tied_versions(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find keys that have conflicting rows tied at their latest sequence value.

    Returns the counts of `tied_rows` and distinct `versions`, and the sorted names of the `differing_columns`.
    """
    version_keys = [*keys, sequence_col]
    data_cols = [name for name in df.columns if name not in version_keys]
    latest_counts = get_latest_records(
        df.groupBy(*version_keys).count(), keys, [sequence_col]
    )
    tied_keys = broadcast_if_small(
        materialize(latest_counts.filter("count > 1").select(*version_keys))
    )
    versions = (
        lookup(df, tied_keys, version_keys, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )

    def has_conflict(name: str) -> Column:
        return F.min(struct(name)) != F.max(struct(name))

    return (
        versions.groupBy(*version_keys)
        .agg(
            F.sum("_copies").alias("tied_rows"),
            count("*").alias("versions"),
            matching_names({name: has_conflict(name) for name in data_cols}).alias(
                "differing_columns"
            ),
        )
        .filter("versions > 1")
    )
