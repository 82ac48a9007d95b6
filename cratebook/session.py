"""The Spark session used by the command line and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Numeric overflow must raise an error instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Joins on a skewed artist or title key rely on AQE to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Handle skew in the plain joins of ad hoc SQL too, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, and cleaning 17 numeric columns would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column doubles the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("cratebook").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
