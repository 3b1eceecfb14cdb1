"""SparkSession setup with tuned defaults. Job results do not depend on these settings."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Lets identical stages of an iterative job reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Unlike the default encoding, this has min/max statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def start_session(
    app_name: str = "edgelog", conf: SparkConf | None = None
) -> SparkSession:
    """Get or create a session. The cluster configuration and ``conf`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    spark = (builder.config(conf=conf) if conf else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
