"""Session settings the jobs are designed around when they run on a large cluster.

The analyses never change session settings themselves; a deployment applies
these when it builds its session (``builder.config(...)`` or
``spark-defaults.conf``).  Each entry says why it matters for these jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing; with 100 TB of
# orders the first aggregations shuffle far less than that (map-side combine),
# so adaptive execution merges small partitions up to this size.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Settings for running the order jobs over very large tables.

    ``shuffle_partitions`` is the starting partition count of each shuffle;
    adaptive execution coalesces it to ``ADVISORY_PARTITION_BYTES`` per task.
    """
    return {
        # Re-plan at runtime: broadcast small per-category or per-value tables,
        # coalesce small shuffle partitions, and split skewed join partitions
        # (a hot revenue value or order id joined back to its rows).
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Parquet splits of 256 MB keep scan tasks few but small enough to stay in memory.
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Keyed streaming state (the set of customers seen) can hold a row per
        # customer; RocksDB keeps it off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Workbooks are about 50 KB each; smaller Arrow batches bound the memory
        # of the Python parsing step.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        # Checkpointed intermediates go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str = "ordersight", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with :func:`recommended_conf` applied, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
