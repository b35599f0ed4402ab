"""Keeping an archive folder of log records up to date without duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators.extents import distinct_records, log_extents
from logslice.operators.slicing import fetch_ranges
from logslice.schema import RECORD_KEY, TP
from logslice.session import ensure_checkpoint_dir
from logslice.sources.logs import read_archive, read_log, write_log


def new_records(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """The records of ``batch`` whose (topic, partition, offset) the archive does not hold.

    Only the archive's keys inside the batch's own offset extents are read, so Parquet
    statistics skip the rest of the archive; the anti-join then shuffles keys only.
    """
    # Dealt by key first, rows are sorted once to drop copies, and not before the shuffle too.
    incoming = distinct_records(batch.repartition(*RECORD_KEY))
    extents = log_extents(batch, count_records=False).select(
        *TP, F.col("begin_offset").alias("from_offset"), F.col("end_offset").alias("until_offset")
    )
    held = fetch_ranges(archive.select(*RECORD_KEY), extents)
    return incoming.join(held, on=RECORD_KEY, how="left_anti")


def upsert_into_archive(spark: SparkSession, archive_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into an archive folder by topic, partition and offset.

    Records already archived are not added again; new ones are appended, laid out by
    topic and partition. Running the same merge again appends nothing. Returns the
    records that were appended.
    """
    ensure_checkpoint_dir(spark)
    fresh = new_records(read_archive(spark, archive_path), batch)
    # Pin the new rows in the shared checkpoint folder before the archive they were
    # compared with changes.
    staged = fresh.checkpoint(eager=True)
    write_log(staged, archive_path, mode="append")
    return staged


def migrate_archive(spark: SparkSession, source: str, target: str, **reading) -> DataFrame:
    """Store an archive of another tool as a log folder, each record once, and return it.

    ``reading`` tells :func:`logslice.sources.logs.read_log` the format, schema and columns of the source.
    """
    write_log(read_log(spark, source, **reading), target, distinct=True)
    return read_archive(spark, target)
