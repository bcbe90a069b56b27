"""SparkSession setup for the CLI. All other functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Results are in UTC regardless of the session time zone, but parsing is cheapest when it is also UTC.
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting sales when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike legacy INT96, this timestamp type has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Many jobs have the same cleaning stages. These settings let them reuse the compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_or_create_session(
    app_name: str = "salesmart", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, leaving master, memory and shuffle partitions to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
