"""Fit a baseline profile of each entity's files and score files by their deviation from it.

Every file feature is a mean over the file's rows. Its expected range combines between-file variance
with the sampling variance of a mean over few rows. The baseline uses quartiles so that anomalous
files in the training set do not widen that range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    getbit,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from wardlake.functions.columns import is_finite, is_true, quote_identifier
from wardlake.functions.provenance import FILE_PATH, PROVENANCE_COLUMNS
from wardlake.operators.frames import union_all
from wardlake.operators.joins import broadcast_if_small, lookup
from wardlake.operators.versions import get_latest_records

FEATURE_KEYS = ["entity", "column_name", "measure"]
WHOLE_FILE = "(file)"

# Number of hash bits to track. The fraction of values with each bit set reflects a column's value distribution.
_MIX_BITS = 3
_IQR_PER_SIGMA = 1.349
_MIN_SIGMA = 0.01


def _cell_struct_sql(field: StructField, column_id: int) -> str:
    column_sql = quote_identifier(field.name)
    number_sql = "NULL"
    hash_sql = "NULL"
    if isinstance(field.dataType, StringType):
        number_sql = f"octet_length({column_sql})"
        hash_sql = f"nvl2({column_sql}, hash({column_sql}), NULL)"
    elif isinstance(field.dataType, NumericType) and not field.name.endswith("_id"):
        number_sql = column_sql
    measures = f"isnull({column_sql}) AS is_null, double({number_sql}) AS number, int({hash_sql}) AS mix"
    return f"struct({column_id} AS column_id, {measures})"


def _feature_struct(
    measure: str, observed: Column, variance: Column, cell_count: Column
) -> Column:
    schema = "struct<measure string, observed double, variance double, cells bigint>"
    return struct(lit(measure), observed, variance, cell_count).cast(schema)


def _column_features(cells: DataFrame, column_names: Sequence[str]) -> DataFrame:
    def proportion_feature(measure: str, indicator: Column) -> Column:
        observed = avg(indicator.cast("int"))
        return _feature_struct(
            measure, observed, observed * (1 - observed), count(indicator)
        )

    log_size = col("size")
    features = array(
        proportion_feature("null_share", col("is_null")),
        proportion_feature("negative_share", col("number") < 0),
        *(
            proportion_feature(f"value_mix_{bit}", getbit("mix", lit(bit)))
            for bit in range(_MIX_BITS)
        ),
        _feature_struct("log_size", avg(log_size), var_pop(log_size), count(log_size)),
    )
    return (
        cells.withColumn("size", when(is_finite(col("number")), log1p(F.abs("number"))))
        .groupBy("file_id", "column_id")
        .agg(features.alias("features"))
        .select(
            "file_id",
            get(lit(column_names), col("column_id")).alias("column_name"),
            inline("features"),
        )
    )


def profile_files(staged_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each entity's staged data, returning one row per file and feature.

    Each row holds the `observed` mean, the `variance` and the number of values (`cells`).
    """
    column_names, cell_dfs, metadata_dfs = [], [], []
    for entity, staged in staged_by_entity.items():
        fields = [
            field for field in staged.schema if field.name not in PROVENANCE_COLUMNS
        ]
        structs_sql = ", ".join(
            _cell_struct_sql(field, index)
            for index, field in enumerate(fields, start=len(column_names))
        )
        column_names += [field.name for field in fields]
        # Group by a numeric file id, since hashing the long path once per cell would dominate the cost.
        file_id = xxhash64(lit(entity), FILE_PATH).alias("file_id")
        cell_dfs.append(
            staged.select(file_id, "*").selectExpr(
                "file_id", f"inline(array({structs_sql}))"
            )
        )
        metadata_dfs.append(
            staged.select(
                file_id, lit(entity).alias("entity"), "file_metadata.*", "ingest_time"
            )
        )
    row_count = count("*")
    sizes = {
        "log_rows": log(row_count),
        "log_bytes_per_row": log(F.max("file_size") / row_count),
    }
    files = (
        union_all(metadata_dfs)
        .groupBy("file_id", "entity", "file_path")
        .agg(
            F.min("ingest_time").alias("ingest_time"),
            row_count.alias("row_count"),
            array(
                *(
                    _feature_struct(name, size, lit(0), row_count)
                    for name, size in sizes.items()
                )
            ).alias("features"),
        )
    )
    file_features = files.select(
        "file_id", lit(WHOLE_FILE).alias("column_name"), inline("features")
    )
    features = union_all(
        [_column_features(union_all(cell_dfs), column_names), file_features]
    )
    return (
        files.drop("features")
        .join(features.filter(isnotnull("observed")), "file_id")
        .drop("file_id")
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Estimate each feature's `expected` value, `between_files` standard deviation and `within_file` variance."""
    quartiles = percentile_approx("observed", [0.25, 0.5, 0.75])
    return features.groupBy(*FEATURE_KEYS).agg(
        count("*").alias("files"),
        quartiles[1].alias("expected"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA).alias("between_files"),
        percentile_approx("variance", 0.75).alias("within_file"),
    )


def score_files(
    features: DataFrame, baseline: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return each file's most anomalous feature, with its absolute z-score as `score`."""
    cell_count = col("cells")
    single_cell_effect = 1 / cell_count
    variance = (
        col("between_files") ** 2
        + col("within_file") / cell_count
        + single_cell_effect**2
        + _MIN_SIGMA**2
    )
    z_score = F.round(F.abs(col("observed") - col("expected")) / sqrt(variance), 3)
    scored = lookup(features, broadcast_if_small(baseline), FEATURE_KEYS).withColumn(
        "score", z_score
    )
    return get_latest_records(
        scored, ["entity", "file_path"], ["score", "column_name", "measure"]
    ).select(
        "entity",
        "file_path",
        "row_count",
        "score",
        is_true(col("score") > threshold).alias("is_anomalous"),
        "column_name",
        "measure",
        *(F.round(name, 6).alias(name) for name in ("observed", "expected")),
    )
