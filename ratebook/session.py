"""SparkSession setup for the CLI and tests.

These settings only affect performance: the library produces the same results in any session.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs with many small steps would otherwise evict and recompile their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned for small inputs and few cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def build_session(
    local_cores: int | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without `local_cores`, the master and resource settings come from spark-submit."""
    settings = (
        SETTINGS
        | (local_settings(local_cores) if local_cores else {})
        | (overrides or {})
    )
    return SparkSession.builder.appName("ratebook").config(map=settings).getOrCreate()


def copy_session(spark: SparkSession) -> SparkSession:
    """Return a new session with a copy of the current config, which can be changed without affecting `spark`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
