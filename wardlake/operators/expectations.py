"""Named data-quality rules that warn about rows, drop them, or fail an update."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wardlake.functions.columns import (
    all_of,
    any_of,
    first_matching_label,
    matching_names,
    total,
)


class Action(StrEnum):
    """The action to take when a row violates a rule."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


class ExpectationError(RuntimeError):
    """Raised when rows violate a FAIL rule."""


@dataclass(frozen=True)
class Rule:
    """A row passes if the SQL `constraint` is true, or if it is null and `null_ok` is set."""

    name: str
    constraint: str
    action: Action = Action.WARN
    null_ok: bool = False

    def violated(self) -> Column:
        return ~coalesce(expr(self.constraint), lit(self.null_ok))


def violates(rules: Sequence[Rule], action: Action) -> Column:
    """Return a predicate for rows that violate any rule with the given action."""
    return any_of(rule.violated() for rule in rules if rule.action == action)


def tag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the sorted names of the `failed_rules` and the `outcome` of the most severe violation."""
    outcomes = {"failed": Action.FAIL, "dropped": Action.DROP, "warned": Action.WARN}
    outcome = first_matching_label(
        {name: violates(rules, action) for name, action in outcomes.items()}, "passed"
    )
    failed_rules = matching_names({rule.name: rule.violated() for rule in rules})
    return df.withColumns({"failed_rules": failed_rules, "outcome": outcome})


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every DROP rule."""
    return df.filter(~violates(rules, Action.DROP))


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a DROP rule, once each regardless of the number of violations."""
    return df.filter(violates(rules, Action.DROP))


def build_rule_counters(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregates that count all rows, dropped rows, rows kept with a warning, and each rule's violations."""
    is_dropped = violates(rules, Action.DROP)
    conditions = {
        "dropped_records": is_dropped,
        "warned_records": violates(rules, Action.WARN) & ~is_dropped,
        **{f"violations_{index}": rule.violated() for index, rule in enumerate(rules)},
    }
    # As an observed metric, count_if is ten times slower than count(when(...)).
    counters = (
        count(when(condition, 1)).alias(name) for name, condition in conditions.items()
    )
    return [count("*").alias("row_count"), *counters]


def rule_results(
    counts: Mapping[str, int] | DataFrame, rules: Sequence[Rule], dataset: str
) -> list[dict]:
    """Return per-rule pass/fail counts from `build_rule_counters` metrics: ints for a mapping, columns for a DataFrame."""
    return [
        {
            "name": rule.name,
            "dataset": dataset,
            "action": str(rule.action),
            "passed_records": counts["row_count"] - counts[f"violations_{index}"],
            "failed_records": counts[f"violations_{index}"],
        }
        for index, rule in enumerate(rules)
    ]


def observe_rule_counts(
    df: DataFrame, rules: Sequence[Rule], run_action: Callable[[DataFrame], None]
) -> Mapping[str, int]:
    """Run an action such as a write on the unchanged rows, collecting `build_rule_counters` metrics in the same pass."""
    observation = Observation()
    run_action(df.observe(observation, *build_rule_counters(rules)))
    try:
        return observation.get
    except Py4JJavaError:
        # No metrics are observed if the optimizer finds that the action needs none of the rows.
        return df.agg(*build_rule_counters(rules)).first().asDict()


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> Mapping[str, int]:
    """Return the `build_rule_counters` metrics, or raise `ExpectationError` listing the violated FAIL rules."""
    return enforce_rules(df.agg(*build_rule_counters(rules)).first().asDict(), rules)


def enforce_rules(
    counts: Mapping[str, int], rules: Sequence[Rule]
) -> Mapping[str, int]:
    """Like `check_rules`, but for precomputed counts."""
    errors = [
        f"{rule.name} ({rule.constraint}) is violated by {violations} of {counts['row_count']} rows"
        for index, rule in enumerate(rules)
        if rule.action == Action.FAIL and (violations := counts[f"violations_{index}"])
    ]
    if errors:
        raise ExpectationError("; ".join(errors))
    return counts


def constraint_violations(
    df: DataFrame, keys: Sequence[str], not_null: Sequence[str]
) -> DataFrame:
    """Count violating rows, returning one row per NOT NULL column and one for the primary key.

    A key whose columns are all null does not identify a row and is not counted as a duplicate.
    """
    null_counters = {name: f"_nulls_{index}" for index, name in enumerate(not_null)}
    counts_by_key = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        *(
            count_if(isnull(name)).alias(counter)
            for name, counter in null_counters.items()
        ),
    )
    is_duplicate = (col("_rows") > 1) & ~all_of(isnull(key) for key in keys)

    def build_result(
        name: str, violating_rows: Column, duplicate_keys: Column
    ) -> Column:
        return struct(
            lit(name).alias("constraint_name"),
            total("_rows").alias("row_count"),
            violating_rows.alias("violating_rows"),
            duplicate_keys.cast("bigint").alias("repeated_keys"),
        )

    results = array(
        *(
            build_result(f"not_null:{name}", total(counter), lit(None))
            for name, counter in null_counters.items()
        ),
        build_result(
            "primary_key",
            total(when(is_duplicate, col("_rows"))),
            count_if(is_duplicate),
        ),
    )
    return counts_by_key.agg(results.alias("_results")).select(inline("_results"))
