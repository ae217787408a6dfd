"""Shared storage for intermediate results and job outputs.

An intermediate that several branches of one plan read (for example the
per-customer totals that a ranking both counts and joins back) is checkpointed
once, so the order table is scanned once and an executor loss does not force a
recomputation from the source.  Checkpoints and job outputs go under the shared
folder the session names in ``spark.checkpoint.dir``; only a local session
without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then used for the rest of the session.  A cluster session without it is a
    configuration error, since executors cannot share a machine-local folder.
    """
    root = spark.conf.get(_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ordersight-")
    spark.conf.set(_CONF, root)
    return root


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back from there."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job's files under the shared folder."""
    path = os.path.join(shared_root(spark), "ordersight", job, uuid.uuid4().hex)
    return path


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a key of its own for every row in the column ``name``, written once so that the keys stay."""
    numbered = df.withColumn(name, F.monotonically_increasing_id())
    path = new_output_dir(df.sparkSession, "numbered_rows")
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def in_even_parts(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The rows of ``df`` dealt evenly over parts whose size adaptive execution bounds, however large the files are.

    A task that reads a file takes all rows of its split.  Put this before a step whose
    memory grows with the rows of a task, such as telling rows apart or training on them.
    Copies of a row are dealt over all parts.

    With ``rows``, which costs a count, parts hold about so many rows whatever sizes the session sets.
    Use it where rows grow after they are dealt, since adaptive execution sees only the bytes dealt.
    """
    dealt = df.withColumn("_dealt", F.monotonically_increasing_id())
    dealt = dealt.hint("rebalance", "_dealt") if rows is None else dealt.repartition(1 + df.count() // rows, "_dealt")
    return dealt.drop("_dealt")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of a job whose state must outlive one run (tables, stream state)."""
    return os.path.join(shared_root(spark), "ordersight", job)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` narrow rows; else left to a shuffle join.

    Counting stops at the limit; pass a table that is cheap to read twice.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
