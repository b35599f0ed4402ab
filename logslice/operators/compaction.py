"""Merging the many small files of a log archive into few larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logslice.operators.extents import distinct_records
from logslice.schema import LOG_COLUMNS, RECORD_KEY, TP
from logslice.sources.logs import read_archive

FILE_RECORDS = 10_000


def numbered(keys: DataFrame, stretch: int) -> DataFrame:
    """Ranges of offsets (``block``, ``stretch`` offsets each) with ``before``, the records of the partition in earlier ones."""
    blocks = keys.groupBy(*TP, F.expr(f"offset div {stretch}").alias("block")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*TP).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*TP, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def compact_archive(spark: SparkSession, source: str, target: str, records: int = FILE_RECORDS) -> DataFrame:
    """Write the archive in folder ``source`` to the new folder ``target`` with ``records`` records in each file, and return it.

    Only the last file of a partition holds fewer. Each file holds one range of offsets, and repeated records are kept once.
    The old folder is not touched, so readers can use it until ``target`` is complete (``_SUCCESS``), also
    when the job fails and runs again. The returned rows name their ``file``.

    Every record gets its place in its partition: that of its range of offsets, plus its place in the range. So a
    large partition is numbered and written by many tasks.
    """
    log = distinct_records(read_archive(spark, source))
    places = numbered(read_archive(spark, source).select(*RECORD_KEY).distinct(), records)
    within = Window.partitionBy(*TP, "block").orderBy("offset")
    placed = log.withColumn("block", F.expr(f"offset div {records}")).join(places, [*TP, "block"])
    placed = placed.withColumn("file", F.floor((F.col("before") + F.row_number().over(within) - 1) / records))
    # A task may get several files of a partition. All but its last are full, so a new file begins exactly at each border.
    placed = placed.repartition(*TP, "file").select(*LOG_COLUMNS).sortWithinPartitions(*RECORD_KEY)
    placed.write.option("maxRecordsPerFile", records).partitionBy(*TP).parquet(target)
    return read_archive(spark, target).select(*LOG_COLUMNS, F.input_file_name().alias("file"))
