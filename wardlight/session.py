"""SparkSession configuration shared by all jobs."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "wardlight", master: str | None = None
) -> SparkSession:
    """Start or join a session. Memory, shuffle partitions and `spark.checkpoint.dir` are the cluster's to set."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of every expression dominates the runtime of most small jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return (builder.master(master) if master else builder).getOrCreate()
