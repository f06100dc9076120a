"""Default report parameters and session settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

# Default report period: starts and ends midweek and crosses New Year.
DEFAULT_START = date(2023, 12, 27)
DEFAULT_END = date(2024, 1, 23)
DEFAULT_BOROUGH = "Q"

# Whole span of the fact tables, used by the all-history jobs.
FACT_SPAN_START = date(2022, 1, 1)
FACT_SPAN_END = date(2024, 12, 31)

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured shuffle sizes (broadcast only when small, split skewed keys), and
# the session time zone is pinned because timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Shuffle partitions of about 128 MB after coalescing; a partition five
    # times the median (and over 256 MB) counts as skewed and is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "268435456",
    # Scan splits of 256 MB keep task counts manageable on very large tables.
    "spark.sql.files.maxPartitionBytes": "268435456",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fieldops",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; set
    ``shuffle_partitions`` to about two or three times the total cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
