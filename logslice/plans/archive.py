"""Jobs that write log archives and bring raw fetches into the log schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logslice.schema import LOG_COLUMNS
from logslice.session import new_work_dir
from logslice.sources.fetch_dump import conform_fetch_lines
from logslice.sources.logs import read_archive, read_table
from logslice.sources.logs import write_log as _write_log

log_ = logging.getLogger(__name__)


# Every row of the log, repeated rows included.
WRITE_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM records
"""


def write_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive the whole log, as it is, to a folder laid out by topic and partition.

    Appends; repeated rows stay repeated and offsets are never renumbered. Returns the
    folder read back.
    """
    out = target or new_work_dir(spark, "archive")
    _write_log(read_table(spark, tables_dir, "records"), out, mode="append")
    return read_archive(spark, out).select(*LOG_COLUMNS)


# Records of the good fetch lines, one per offset, from the lowest fetch line.
CONFORM_FETCH_DUMP_SQL = r"""
WITH g AS (
  SELECT * FROM fetch_dump
  WHERE "partition" IS NOT NULL AND "offset" >= 0 AND topic = 'checkout.events'
    AND (key IS NULL OR regexp_full_match(key, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'))
    AND (value IS NULL OR regexp_full_match(value, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'))
)
SELECT from_base64(key) AS key, from_base64(value) AS value, topic, "partition", "offset",
       make_timestamptz(timestamp_ms * 1000) AS "timestamp",
       CASE timestamp_type WHEN 'CreateTime' THEN 0 WHEN 'LogAppendTime' THEN 1 WHEN 'NoTimestampType' THEN -1 END AS "timestampType",
       NULL AS headers
FROM g QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY fetch_line) = 1
"""


def conform_fetch_dump(
    spark: SparkSession, tables_dir: str, topic: str = "checkout.events", quarantine_dir: str | None = None
) -> DataFrame:
    """Raw proxy fetch lines as log records; broken lines go to a quarantine folder."""
    records, quarantine = conform_fetch_lines(read_table(spark, tables_dir, "fetch_dump"), topic)
    out = quarantine_dir or new_work_dir(spark, "quarantine")
    quarantine.write.mode("overwrite").parquet(out)
    log_.info("quarantined fetch lines written to %s", out)
    return records
