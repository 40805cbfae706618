"""Append to tables while enforcing data quality rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wardlake.functions.provenance import FILE_PATH
from wardlake.operators import expectations
from wardlake.operators.expectations import Action, Rule
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import Table


def append_checked(
    table: Table,
    df: DataFrame,
    rules: Sequence[Rule],
    label: str | None = None,
    note: str = "",
) -> Mapping[str, int]:
    """Append a batch's valid rows and return data quality counts for the whole batch.

    Violating a FAIL rule raises `ExpectationError` and leaves the table unchanged. Without FAIL rules,
    counting needs no extra pass, unless the table is clustered and the write reads its input twice.
    """

    def append_valid_rows(batch_df: DataFrame) -> None:
        table.append(expectations.filter_valid_rows(batch_df, rules), label, note=note)

    requires_sampling = (
        table.definition
        and table.definition.cluster_by
        and not table.definition.grouped_already
    )
    if (
        requires_sampling
        or any(rule.action == Action.FAIL for rule in rules)
        or (label and table.has(label))
    ):
        rule_counts = expectations.check_rules(df, rules)
        append_valid_rows(df)
        return rule_counts
    return expectations.observe_rule_counts(df, rules, append_valid_rows)


def append_valid_files(table: Table, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Append rows from files that have no FAIL rule violations and have not already been loaded.

    Returns `row_count` and `violations` for every input `file_path`.
    """
    source_df = df.withColumn("file_path", col(FILE_PATH))
    violation_count = count_if(expectations.violates(rules, Action.FAIL)).alias(
        "violations"
    )
    file_stats_df = materialize(
        source_df.groupBy("file_path").agg(
            count("*").alias("row_count"), violation_count
        )
    )
    excluded_files_df = file_stats_df.filter("violations > 0").select("file_path")
    if table.is_written():
        excluded_files_df = materialize(
            union_all([excluded_files_df, table.read().select(FILE_PATH)]).distinct()
        )
    table.append(
        lookup(
            source_df, broadcast_if_small(excluded_files_df), ["file_path"], "left_anti"
        ).drop("file_path")
    )
    return file_stats_df
