"""Column helpers for predicates, labels and aggregations."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return is_true(F.abs(value) < float("inf"))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted, non-null array of the names whose condition is true."""
    empty_array = array().cast("array<string>")
    matches = (
        when(conditions[name], array(lit(name))).otherwise(empty_array)
        for name in sorted(conditions)
    )
    return concat(empty_array, *matches)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    labels = (when(condition, label) for label, condition in cases.items())
    return coalesce(*labels, lit(otherwise))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_money(amount_col: str, condition: Column | None = None) -> Column:
    """Return the exact decimal sum of a monetary column over the matching rows, or 0 if there are none."""
    amount = col(amount_col) if condition is None else when(condition, col(amount_col))
    return total(amount).cast(MONEY_TOTAL_TYPE)
