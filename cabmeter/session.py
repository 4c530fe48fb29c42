"""SparkSession creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only: these settings don't affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader and a larger cache, generated code is compiled once rather than per job and stream.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fit a year of daily sketches in a task's hash table to avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let each task write to a few output partitions concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# This logger emits a file-not-found warning and stack trace for every glob path, even though the read succeeds.
_NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    app_name: str = "cabmeter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from the cluster configuration."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _NOISY_LOGGER, "ERROR"
    )
    return spark


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same SparkContext and configuration, plus overrides that don't affect other jobs."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session
