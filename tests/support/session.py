"""SparkSession setup for tests."""

import tempfile

from pyspark.sql import SparkSession

from ladlework.session import build_session

# Tests run thousands of tiny queries, so the optimizing (C2) JIT compiler is not worth its cost.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


def start_test_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start a local session in a daylight saving time zone, which must not affect any result."""
    conf = {
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(overrides or {}),
    }
    spark = build_session("ladlework tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.gettempdir())
    return spark
