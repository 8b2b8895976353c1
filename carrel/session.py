"""SparkSession builder with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results, so the jobs also run on an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE use a shuffled hash join instead of a sort-merge join when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load generates more classes than the default cache size of 100, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Without ``spark.master`` in ``settings``, ``spark-submit`` chooses it."""
    return (
        SparkSession.builder.appName("carrel")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
