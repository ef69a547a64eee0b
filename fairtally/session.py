"""Recommended Spark configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Upload only each micro-batch's state changes instead of whole state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "fairtally", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition counts are left to the deployment."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
