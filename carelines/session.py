"""SparkSession setup for running jobs from the command line or a script."""

from pyspark.sql import SparkSession

# Tuned for jobs that chain many compute-heavy stages, reuse generated code and may have skewed joins on person
# or concept keys. These settings only affect performance; the library works without them.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(master: str | None = None, **extra_conf: str) -> SparkSession:
    """Get or create a session on `master` (default: from `spark-submit`) with `DEFAULT_SPARK_CONF` and `extra_conf`."""
    builder = SparkSession.builder.appName("carelines").config(
        map=DEFAULT_SPARK_CONF | extra_conf
    )
    return (builder.master(master) if master else builder).getOrCreate()
