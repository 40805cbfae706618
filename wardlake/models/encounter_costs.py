"""Predict an encounter's total cost from its type, organization, timing and patient demographics."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    lit,
    log,
    log1p,
    lower,
    trim,
    unix_date,
    when,
)

from wardlake.functions.columns import is_finite, is_true
from wardlake.functions.time import seconds_between, utc_date
from wardlake.sources.storage import Location

# Feature hashing keeps the model size fixed regardless of the number of organizations.
_HASHED_FEATURES = 512
_LEAST_COST, _GREATEST_COST = 0.01, 1e12
_DAYS_PER_YEAR = 365.25


def has_usable_cost() -> Column:
    cost = col("total_claim_cost")
    return is_finite(cost) & (cost > 0)


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _numeric_features() -> dict[str, Column]:
    start = col("encounter_start_date")
    base_cost = col("base_encounter_cost")
    raw_features = {
        "base": when(base_cost > 0, log(base_cost)),
        "duration": log1p(
            _clip(seconds_between(start, "encounter_end_date") / 3600, 0, 10_000)
        ),
        "age": _clip(datediff(utc_date(start), "birthdate") / _DAYS_PER_YEAR, 0, 110),
        "year": _clip(unix_date(utc_date(start)) / _DAYS_PER_YEAR, -50, 100),
    }
    return {
        **{
            f"_{name}": coalesce(value, lit(0.0))
            for name, value in raw_features.items()
        },
        **{
            f"_no_{name}": value.isNull().cast("double")
            for name, value in raw_features.items()
        },
    }


def _categorical_features() -> dict[str, Column]:
    encounter_class = lower(trim("encounter_class"))
    return {
        "_class": encounter_class,
        "_class_without_base": when(
            ~is_true(col("base_encounter_cost") > 0), encounter_class
        ),
        "_code": col("encounter_code"),
        "_organization": col("organization_id"),
        "_gender": col("gender"),
    }


def fit(encounters: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on log cost in one pass, or return None if no row has a usable cost.

    `encounters` must include the patient's `birthdate` and `gender`.
    """
    numeric = _numeric_features()
    categorical = _categorical_features()
    training_data = encounters.filter(has_usable_cost()).withColumn(
        "label", log("total_claim_cost")
    )
    if training_data.isEmpty():
        return None
    stages = [
        FeatureHasher(
            numFeatures=_HASHED_FEATURES,
            inputCols=list(categorical),
            outputCol="_hashed",
        ),
        VectorAssembler(inputCols=[*numeric, "_hashed"], outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(
        training_data.withColumns({**numeric, **categorical})
    )


def predict(model: PipelineModel | None, encounters: DataFrame) -> DataFrame:
    """Add a finite, positive `predicted_cost`, falling back to the base cost if there is no model."""
    features = encounters.withColumns(
        {**_numeric_features(), **_categorical_features()}
    )
    scored = (
        model.transform(features)
        if model
        else features.withColumn("prediction", col("_base"))
    )
    cost = exp(
        _clip(col("prediction"), math.log(_LEAST_COST), math.log(_GREATEST_COST))
    )
    return scored.select(*encounters.columns, F.round(cost, 2).alias("predicted_cost"))


def save(model: PipelineModel, model_dir: Location) -> None:
    """Save the model as the latest version in `model_dir`."""
    staging_dir = model_dir.draft()
    model.save(staging_dir.uri)
    staging_dir.publish_as(
        model_dir / f"model-{len(_list_model_versions(model_dir)):06d}"
    )


def load(model_dir: Location) -> PipelineModel:
    """Load the latest model version from `model_dir`."""
    return PipelineModel.load((model_dir / _list_model_versions(model_dir)[-1]).uri)


def _list_model_versions(model_dir: Location) -> list[str]:
    return [name for name in model_dir.names() if name.startswith("model-")]
