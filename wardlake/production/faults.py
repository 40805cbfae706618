"""Inject reproducible faults into data to exercise data quality rules."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from wardlake.functions import csv, draws
from wardlake.operators.frames import with_columns_evaluated_once
from wardlake.operators.lines import get_file_headers, is_data_line, with_file_columns
from wardlake.specs import TableSpec


class FaultColumns(NamedTuple):
    """CSV header names of the columns to null out (`blank`) and to negate (`negate`)."""

    blank: Sequence[str] = ()
    negate: Sequence[str] = ()


# ID columns to null out and amount columns to negate, by entity.
FAULT_PLAN = {
    "encounters": FaultColumns(blank=["PATIENT"], negate=["PAYER_COVERAGE"]),
    "claims": FaultColumns(blank=["Id", "PATIENTID", "PROVIDERID"]),
    "claims_transactions": FaultColumns(negate=["PAYMENTS"]),
    "conditions": FaultColumns(blank=["PATIENT", "ENCOUNTER"]),
    "medications": FaultColumns(negate=["TOTALCOST"]),
}

# Bounds for the per-file fault rate: the probability that a targeted cell is corrupted.
MIN_RATE, MAX_RATE = 0.01, 0.05

_NON_ZERO_NUMBER = r'\A("?)-?(?=.*[1-9])\d+(?:\.\d+)?\1\z'


def fault_rate(run_name: Column | str, entity: Column | str, seed: int = 42) -> Column:
    """Return a deterministic pseudo-random fault rate for the given run and entity."""
    return MIN_RATE + (MAX_RATE - MIN_RATE) * draws.uniform(
        seed, "rate", run_name, entity
    )


def inject_nulls(
    rows: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str],
    fraction: float | Column = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Null out each value in `columns` with probability `fraction`. `identity` lists the row key columns."""
    fault_masks = {
        name: draws.uniform(seed, f"blank/{name}", *identity) < fraction
        for name in columns
    }
    return rows.withColumns(
        {name: when(~mask, col(name)) for name, mask in fault_masks.items()}
    )


def inject_negatives(
    rows: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str],
    fraction: float | Column = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Negate each value in `columns` with probability `fraction`. `identity` lists the row key columns."""
    fault_masks = {
        name: draws.uniform(seed, f"negate/{name}", *identity) < fraction
        for name in columns
    }
    return rows.withColumns(
        {
            name: when(mask & (col(name) != 0), -col(name)).otherwise(col(name))
            for name, mask in fault_masks.items()
        }
    )


def planned_columns(
    spec: TableSpec, plan: Mapping[str, FaultColumns] = FAULT_PLAN
) -> FaultColumns:
    """Return an entity's fault columns, with CSV header names mapped to schema column names."""
    header_to_column = dict(zip(spec.header_names, spec.schema.names, strict=True))
    return FaultColumns(
        *(
            [header_to_column[name] for name in names]
            for names in plan.get(spec.name, FaultColumns())
        )
    )


def corrupt_table(
    rows: DataFrame,
    spec: TableSpec,
    run_name: str,
    seed: int = 42,
    plan: Mapping[str, FaultColumns] = FAULT_PLAN,
) -> DataFrame:
    """Apply the fault plan to typed rows before export, using the fault rate for the run and entity."""
    columns = planned_columns(spec, plan)
    rate = fault_rate(lit(run_name), lit(spec.name), seed)
    negated_df = inject_negatives(rows, columns.negate, spec.keys, rate, seed)
    return inject_nulls(negated_df, columns.blank, spec.keys, rate, seed)


def plan_faults(
    files_df: DataFrame, seed: int = 42, plan: Mapping[str, FaultColumns] = FAULT_PLAN
) -> DataFrame:
    """Add each file's fault rate, field count and target field indices, given its `run_name`, `entity` and `header`."""
    header_names = csv.split_fields(ltrim("header", lit("\N{BYTE ORDER MARK}")))

    def get_target_indices(fault_type: str) -> Column:
        columns_by_entity = {
            entity: list(getattr(faults, fault_type)) for entity, faults in plan.items()
        }
        entity_cases = (
            when(col("entity") == entity, lit(columns))
            for entity, columns in columns_by_entity.items()
        )
        target_names = coalesce(*entity_cases, array().cast("array<string>"))
        return array_remove(
            transform(
                target_names, lambda name: array_position(header_names, name) - 1
            ),
            -1,
        )

    file_columns = {
        "width": size(header_names),
        "rate": fault_rate("run_name", "entity", seed),
    }
    return files_df.withColumns(
        file_columns
        | {field: get_target_indices(field) for field in FaultColumns._fields}
    )


def apply_faults(lines: DataFrame, seed: int = 42) -> DataFrame:
    """Inject faults into each line's `value`. Requires `line_no` and the per-file columns from `plan_faults`.

    Only sampled cells are modified; all others keep their exact text. Header lines are left unchanged,
    as are lines whose field count differs from the header's, since their cells cannot be mapped to columns.
    """

    def sample_indices(fault_type: str) -> Column:
        def is_sampled(place: Column) -> Column:
            return draws.uniform(
                seed, fault_type, "run_name", "entity", "line_no", place
            ) < col("rate")

        return F.filter(fault_type, is_sampled)

    flagged_df = with_columns_evaluated_once(
        lines, blanked=sample_indices("blank"), negated=sample_indices("negate")
    )
    cells = csv.split_raw_fields(col("value"))
    should_corrupt = (
        (size("blanked") + size("negated") > 0)
        & is_data_line()
        & (size(cells) == col("width"))
    )
    value = when(
        should_corrupt, array_join(transform(cells, _corrupt_cell), ",")
    ).otherwise(col("value"))
    return flagged_df.withColumn("value", value).select(*lines.columns)


def corrupt_lines(
    lines: DataFrame, seed: int = 42, plan: Mapping[str, FaultColumns] = FAULT_PLAN
) -> DataFrame:
    """Apply the fault plan to CSV lines with `file_path`, `run_name`, `entity`, `line_no` and `value` columns."""
    join_keys = ["file_path", "run_name", "entity"]
    planned_df = with_file_columns(
        lines, plan_faults(get_file_headers(lines, join_keys), seed, plan), join_keys
    )
    return apply_faults(planned_df, seed).select(*lines.columns)


def _corrupt_cell(cell: Column, place: Column) -> Column:
    with_minus = regexp_replace(cell, r'\A"?', "$0-")
    without_minus = replace(cell, lit("-"))
    negated = when(cell.contains("-"), without_minus).otherwise(with_minus)
    return (
        when(array_contains("blanked", place) & (cell != '""'), "")
        .when(array_contains("negated", place) & cell.rlike(_NON_ZERO_NUMBER), negated)
        .otherwise(cell)
    )
