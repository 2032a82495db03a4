"""SparkSession builder with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load compiles the same few stages for eight tables, exceeding the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage ID from generated class names so identical stages elsewhere in a plan reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark sends listeners a plan description after every AQE update, and the verbose format is slow to generate.
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session. With isolation enabled, tasks would make a remote class lookup
    # for every name that generated code initially fails to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "touchline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
