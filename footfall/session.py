"""A Spark session with the library's recommended settings. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat their stages; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Only affects how timestamps are displayed; results do not depend on it.
    "spark.sql.session.timeZone": "UTC",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all its tasks in one local process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, resources and the shared folder come from spark-submit."""
    builder = SparkSession.builder.appName("footfall")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
