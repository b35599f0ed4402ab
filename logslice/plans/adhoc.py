"""The headline ad-hoc queries: how many records of a topic, between two times, contain
some text; the same as chained SQL statements; and extracting a slice as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.text import like_bytes
from logslice.plans._sql import bytes_contains, utc
from logslice.operators.slicing import slice_log
from logslice.schema import RECORD_KEY
from logslice.sources.logs import read_table

# DuckDB statement of the headline count, over views named after the tables.
COUNT_IN_TIME_WINDOW_SQL = f"""
WITH sel AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM records WHERE topic = 'web.clicks'
), b AS (
  SELECT topic, "partition",
         min("offset") AS b_begin, max("offset") + 1 AS b_end,
         min(CASE WHEN "timestamp" >= {utc("2025-03-05 00:00:00")} THEN "offset" END) AS f_s,
         min(CASE WHEN "timestamp" >= {utc("2025-03-12 00:00:00")} THEN "offset" END) AS f_e
  FROM sel GROUP BY ALL
)
SELECT count(*)::BIGINT AS n
FROM sel JOIN b USING (topic, "partition")
WHERE sel."offset" >= coalesce(f_s, b_begin) AND sel."offset" < coalesce(f_e, b_end)
  AND {bytes_contains("value", '"k": 7')}
"""


def count_in_time_window(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "web.clicks",
    start: str = "20250305",
    end: str = "20250312",
    time_format: str = "yyyyMMdd",
    tz: str = "UTC",
    like: str = '%"k": 7%',
) -> DataFrame:
    """Count the records of one topic, sliced between two formatted times, whose payload
    matches a case-sensitive ``LIKE`` pattern. One row: ``n``.

    The slice goes by offsets: from the first record at or after ``start`` to the first
    at or after ``end`` in each partition, whatever the timestamps in between. Only the
    keys of matching records are shuffled, to count repeated copies once.
    """
    records = read_table(spark, tables_dir, "records")
    sliced = slice_log(
        records, topics=topic, start_time=start, end_time=end, time_format=time_format, tz=tz, dedupe=False
    )
    matching = sliced.where(like_bytes("value", like)).select(*RECORD_KEY).distinct()
    return matching.agg(F.count("*").alias("n"))


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline query with its default parameters."""
    return count_in_time_window(spark, tables_dir)

