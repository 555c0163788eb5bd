"""Spark session settings the library expects.

Timestamps are zoneless (TIMESTAMP_NTZ) and every time computation in the
library is zone-independent, but the session is pinned to UTC anyway so that
anything printed or exported reads the same everywhere. Adaptive query
execution stays on: it coalesces small shuffle partitions, turns joins whose
measured side is small into broadcasts, and splits skewed join partitions
(hot users, hot courses, hot openings) at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for k, v in SETTINGS.items():
        if k != "spark.ui.enabled":
            spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "mentorloom") -> SparkSession:
    """A session with the library's settings; the cluster's own settings win
    for anything not listed here (including ``spark.checkpoint.dir``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
