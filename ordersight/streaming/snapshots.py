"""Running a streaming aggregation durably and reading its latest complete result.

A stream's running state lives in its checkpoint folder, so a stopped job
resumes where it left off and every input file is read exactly once.  Each
micro-batch writes the complete aggregate as its own snapshot folder
(``epoch=<batch id>``); a batch replayed after a failure rewrites only its own
snapshot, so the sink is idempotent.  The grouped results kept this way are
small (months, category-months, one headline row), so a full snapshot per
batch is cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.operators.stage import path_exists


def source_key(folder: str) -> str:
    """A short stable name for a source folder, to keep one state folder per source."""
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def source_version(spark: SparkSession, path: str) -> str:
    """A short name for a stored table as it is now: its path and the length and time of change of its oldest file.

    A stream keyed by it goes on when files are added to the table's folder, and starts anew when the table is replaced.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f for f in store.listStatus(target) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    ages = sorted((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files)
    return source_key(f"{path}:{ages[:1]}")


def run_to_snapshots(result: DataFrame, state_dir: str, output_dir: str, mode: str = "complete", summary: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process every available input once (resuming from ``state_dir``) and stop.

    ``mode`` says whether each batch stores the whole result, its changed rows (``update``) or its new
    ones (``append``); ``summary`` is applied to them before.
    """

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        (summary(batch) if summary else batch).write.mode("overwrite").parquet(f"{output_dir}/epoch={batch_id}")

    query = (
        result.writeStream.outputMode(mode)
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def snapshots(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """What all batches stored, with the column ``epoch``."""
    schema = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(output_dir) if path_exists(spark, output_dir) else spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot written by :func:`run_to_snapshots`, without its epoch column."""
    snaps = snapshots(spark, output_dir, schema)
    newest = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(F.broadcast(newest), on="epoch").select(*[f.name for f in schema.fields])
