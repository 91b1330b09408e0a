"""Recommended SparkSession settings. The library also works with any other classic (non-Connect) session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # One loop iteration can generate more than the default 100 cached classes, forcing recompilation every iteration.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the query plan for listeners after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Streams without a watermark accumulate too much state to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings.

    The master, resources and ``spark.checkpoint.dir`` are left to the deployment.
    """
    return SparkSession.builder.appName("statefold").config(map=RECOMMENDED_SETTINGS)
