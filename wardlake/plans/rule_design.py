"""Find coverage gaps in a spec's data quality rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    split,
    when,
)
from pyspark.sql.types import NumericType, StringType

from wardlake.functions.columns import any_of, total
from wardlake.operators.expectations import Action, Rule, violates
from wardlake.operators.frames import literal_rows, union_all
from wardlake.production.faults import planned_columns
from wardlake.sources.datasets import measure_stages
from wardlake.specs import TableSpec

_COVERAGE_SCHEMA = "column_name string, fault string, exposed_rows bigint, rejected bigint, warned bigint, missed bigint"
_COUNT_PREDICATES = {
    "tested_rows": "outcome != '-'",
    "violating_rows": "outcome = 'n'",
    "unflagged_rows": "outcome = 'n' AND NOT flagged",
}


def _is_flagged(spec: TableSpec) -> Column:
    return any_of(rule.violated() for rule in spec.rules)


def fault_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rules would catch each type of injected fault.

    Each fault is simulated on every staged row that it can change and that currently passes all rules.
    Each such row is then counted as `rejected`, `warned` or `missed`.
    """

    def simulate_fault(
        df: DataFrame, spec: TableSpec, column: str, fault: str, faulty_value: Column
    ) -> DataFrame:
        is_rejected = violates(spec.rules, Action.DROP) | violates(
            spec.rules, Action.FAIL
        )
        return df.withColumn(
            column, faulty_value.cast(spec.schema[column].dataType)
        ).agg(
            lit(column).alias("column_name"),
            lit(fault).alias("fault"),
            count("*").alias("exposed_rows"),
            count_if(is_rejected).alias("rejected"),
            count_if(_is_flagged(spec) & ~is_rejected).alias("warned"),
            count_if(~_is_flagged(spec)).alias("missed"),
        )

    def measure_coverage(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        clean_df = staged_df.filter(~_is_flagged(spec))
        targets = planned_columns(spec)
        null_results = (
            simulate_fault(clean_df.filter(isnotnull(c)), spec, c, "null", lit(None))
            for c in targets.blank
        )
        negative_results = (
            simulate_fault(clean_df.filter(col(c) > 0), spec, c, "negative", -col(c))
            for c in targets.negate
        )
        return union_all(
            [
                literal_rows(spark, [], _COVERAGE_SCHEMA),
                *null_results,
                *negative_results,
            ]
        )

    return measure_stages(spark, data_dir, measure_coverage)


def _candidate_rules(spec: TableSpec) -> list[Rule]:
    rules = []
    for field in spec.schema:
        name = field.name
        rules.append(Rule(f"{name}_null", f"`{name}` IS NOT NULL"))
        if isinstance(field.dataType, NumericType):
            rules.append(Rule(f"{name}_negative", f"`{name}` >= 0", null_ok=True))
        elif isinstance(field.dataType, StringType):
            rules.append(
                Rule(f"{name}_padded", f"`{name}` = trim(`{name}`)", null_ok=True)
            )
    return rules


def rule_suggestions(
    spark: SparkSession, data_dir: str, max_share: float = 0.1
) -> DataFrame:
    """Suggest rules with a violation rate of at most `max_share` that catch staged rows the existing rules miss.

    Each column is checked for nulls, negative numbers and untrimmed strings. `description`, `constraint` and
    `null_ok` follow the spec format, and `unflagged_rows` counts the additional rows the rule would flag.
    """

    def suggest_rules(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
        rules = _candidate_rules(spec)
        # There are few distinct outcome patterns, so grouping by pattern is much cheaper than counting per rule.
        outcome_exprs = (
            f"CASE ({rule.constraint}) WHEN true THEN 'y' WHEN false THEN 'n' ELSE '-' END"
            for rule in rules
        )
        by_pattern = staged_df.groupBy(
            concat(*map(expr, outcome_exprs)).alias("pattern"),
            _is_flagged(spec).alias("flagged"),
        )
        outcomes_df = by_pattern.count().select(
            "*", posexplode(split("pattern", "")).alias("rule", "outcome")
        )
        counts_df = outcomes_df.groupBy("rule").agg(
            *(
                total(when(expr(predicate), col("count"))).alias(name)
                for name, predicate in _COUNT_PREDICATES.items()
            )
        )
        attrs_by_column = {
            "description": "name",
            "constraint": "constraint",
            "null_ok": "null_ok",
        }
        rule_columns = (
            get(lit([getattr(rule, attr) for rule in rules]), col("rule")).alias(column)
            for column, attr in attrs_by_column.items()
        )
        within_threshold = col("violating_rows") <= max_share * col("tested_rows")
        return counts_df.filter(within_threshold & (col("unflagged_rows") > 0)).select(
            *rule_columns, *_COUNT_PREDICATES
        )

    return measure_stages(spark, data_dir, suggest_rules)
