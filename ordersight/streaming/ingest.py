"""Continuous workbook ingest: files are parsed once as they land; the table stays current.

Workbooks land in a folder and are read as a binary file stream, oldest first.
Each micro-batch parses only its new files and keeps the parsed rows durably
under ``<location>_parsed/epoch=<batch id>`` (a replayed batch rewrites only its
own epoch).  The order table, its quarantine and the unreadable-file list are
rebuilt from all parsed rows with the batch ingest's rules, so a file
landing later can still move an order from the table into the quarantine, and
the end state equals the batch ingest over the same files however the stream
was split or restarted.

They are rebuilt whenever the number of batches has doubled, and once all landed
files are parsed.  So catching up with many files costs a few rebuilds, not one
per batch.  ``<location>_shown`` says up to which batch the tables are current; a run
that stopped before it could rebuild them leaves that to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.operators.stage import path_exists
from ordersight.sources import load, workbooks
from ordersight.sources.ingest import create_unreadable_table


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def workbook_stream(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None, pattern: str = "*.xlsx"
) -> DataFrame:
    """A stream of workbook files (``path``, ``content``) landing anywhere under ``folder``.

    A batch can be limited by its files or by their size, not by both.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


def _parsed_so_far(spark: SparkSession, parsed_dir: str) -> DataFrame:
    schema = T.StructType(workbooks.PARSED_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(schema).parquet(parsed_dir)


def _last_shown(spark: SparkSession, shown_dir: str) -> int:
    """The last batch that the tables hold, or -1."""
    if not path_exists(spark, shown_dir):
        return -1
    return spark.read.schema("epoch long").parquet(shown_dir).agg(F.max("epoch")).first()[0]


def keep_order_table(stream: DataFrame, table: str, location: str, state_dir: str) -> DataFrame:
    """Ingest every workbook that has landed into ``table`` and stop; rerun to pick up new files.

    Returns the order table as read back after the last batch.
    """
    spark = stream.sparkSession
    parsed_dir, shown_dir = f"{location}_parsed", f"{location}_shown"
    create_unreadable_table(spark, f"{table}_unreadable", f"{location}_unreadable")
    load.create_order_table(spark, table, location)
    load.create_quarantine_table(spark, f"{table}_quarantine", f"{location}_quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        workbooks.parse_workbooks(batch).write.mode("overwrite").parquet(f"{parsed_dir}/epoch={batch_id}")
        if (batch_id + 1).bit_count() == 1:  # as many batches again as at the last rebuild
            rebuild()

    def rebuild() -> None:
        if not path_exists(spark, parsed_dir):
            return
        parsed = _parsed_so_far(spark, parsed_dir)
        last = parsed.agg(F.max("epoch")).first()[0]
        if last is None or last == _last_shown(spark, shown_dir):
            return
        load.replace_contents(workbooks.unreadable_files(parsed), f"{table}_unreadable")
        load.load_orders(spark, workbooks.workbook_rows(parsed), table, location, f"{table}_quarantine", f"{location}_quarantine")
        spark.range(last, last + 1, 1, 1).toDF("epoch").write.mode("append").parquet(shown_dir)

    query = (
        stream.select("path", "content")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rebuild()
    return spark.table(table)


def landed_file_count(spark: SparkSession, location: str) -> DataFrame:
    """Files ingested so far, one row per distinct path, from the durable parsed rows."""
    return _parsed_so_far(spark, f"{location}_parsed").select(F.countDistinct("source_file").alias("files"))
