"""Detect outlier charge amounts per procedure using Tukey's outer fences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
)

from wardlake.functions.columns import MONEY_TOTAL_TYPE
from wardlake.operators.expectations import Action, Rule
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.ordered import exact_quantiles

CODE = "procedure_code"
BOUNDS = ("lower_bound", "upper_bound")

WITHIN_BOUNDS = Rule(
    "amount_outlier",
    "amount BETWEEN lower_bound AND upper_bound",
    Action.WARN,
    null_ok=True,
)


def fit_bounds(
    charges: DataFrame, min_charges: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Compute bounds for each procedure with at least `min_charges` charges, plus global bounds under a null code."""
    code = col(CODE)
    group_codes = array_distinct(array(code, lit(None)))
    amounts = charges.select(explode(group_codes).alias(CODE), "amount")
    quartiles = exact_quantiles(amounts, [CODE], "amount", {"q1": 0.25, "q3": 0.75})
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return quartiles.filter(code.isNull() | (col("row_count") >= min_charges)).select(
        "*",
        (col("q1") - margin).cast(MONEY_TOTAL_TYPE).alias("lower_bound"),
        (col("q3") + margin).cast(MONEY_TOTAL_TYPE).alias("upper_bound"),
    )


def apply_bounds(charges: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add bounds and `is_outlier` to each charge, falling back to the global bounds if its procedure has none."""
    global_bounds = bounds.filter(isnull(CODE)).first() or dict.fromkeys(BOUNDS)
    joined = lookup(charges, broadcast_if_small(bounds.select(CODE, *BOUNDS)), [CODE])
    filled_bounds = {
        name: coalesce(name, lit(global_bounds[name]).cast(MONEY_TOTAL_TYPE))
        for name in BOUNDS
    }
    return joined.withColumns(filled_bounds).withColumn(
        "is_outlier", WITHIN_BOUNDS.violated()
    )
