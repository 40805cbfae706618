"""Create Spark sessions with this library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# The first two control parsing of timezone-naive timestamps and duplicate JSON keys. The rest do not affect results.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply `defaults` to any config keys that are not explicitly set."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in defaults.items():
        cloned_session.conf.set(key, spark.conf.get(key, value))
    return cloned_session
