"""Jobs that answer offset questions: markers, times, last N, ranges and chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.text import as_text
from logslice.functions.times import parse_time_micros
from logslice.operators import checks, chunks, extents, slicing, snapshots
from logslice.operators.selection import select_partitions
from logslice.plans._sql import utc
from logslice.schema import RECORD_KEY, TP
from logslice.sources.logs import read_table

_BOUNDS = """
b AS (
  SELECT topic, "partition", min("offset") AS b_begin, max("offset") + 1 AS b_end
  FROM records GROUP BY topic, "partition"
)"""

# Offsets map entries with -2 and -1 replaced by real offsets.
RESOLVE_OFFSETS_SQL = f"""
WITH {_BOUNDS}, want(topic, "partition", o) AS (
  VALUES ('payments', 0, -2::BIGINT), ('payments', 1, -1::BIGINT), ('payments', 2, 17::BIGINT),
         ('alerts', 0, -1::BIGINT), ('alerts', 1, -2::BIGINT)
)
SELECT want.topic, want."partition",
       CASE o WHEN -2 THEN b_begin WHEN -1 THEN b_end ELSE o END AS "offset"
FROM want LEFT JOIN b USING (topic, "partition")
"""


def resolve_offsets(
    spark: SparkSession,
    tables_dir: str,
    offsets: str = '{"payments":{"0":-2,"1":-1,"2":17},"alerts":{"0":-1,"1":-2}}',
) -> DataFrame:
    """Replace -2 (earliest) and -1 (latest) in an offsets map by the log's offsets."""
    return extents.resolve_offsets(read_table(spark, tables_dir, "records"), offsets)


def _for_time_sql(fallback: str) -> str:
    return f"""
SELECT topic, "partition",
       coalesce(min(CASE WHEN "timestamp" >= {utc("2025-03-10 00:00:00")} THEN "offset" END), {fallback}) AS "offset",
       min(CASE WHEN "timestamp" >= {utc("2025-03-10 00:00:00")} THEN "offset" END) IS NOT NULL AS matched
FROM records GROUP BY topic, "partition"
"""


START_OFFSETS_FOR_TIME_SQL = _for_time_sql('min("offset")')
END_OFFSETS_FOR_TIME_SQL = _for_time_sql('max("offset") + 1')


def start_offsets_for_time(
    spark: SparkSession, tables_dir: str, time: str = "2025-03-10 00:00:00", time_format: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC"
) -> DataFrame:
    """Per partition, the first offset at or after a time, else the partition's beginning."""
    return extents.offsets_for_time(read_table(spark, tables_dir, "records"), time, time_format, tz, "earliest")


def end_offsets_for_time(
    spark: SparkSession, tables_dir: str, time: str = "2025-03-10 00:00:00", time_format: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC"
) -> DataFrame:
    """Per partition, the first offset at or after a time, else one past the partition's end."""
    return extents.offsets_for_time(read_table(spark, tables_dir, "records"), time, time_format, tz, "latest")


RECENT_OFFSETS_SQL = """
SELECT topic, "partition", greatest(min("offset"), max("offset") + 1 - 1000) AS "offset"
FROM records GROUP BY topic, "partition"
"""


def recent_offsets(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Per partition, the offset ``n`` before its end, clamped to its beginning."""
    return extents.recent_offsets(read_table(spark, tables_dir, "records"), n)


SLICE_RANGES_SQL = f"""
SELECT topic, "partition",
  coalesce(min(CASE WHEN "timestamp" >= {utc("2025-03-09 12:00:00")} THEN "offset" END), min("offset")) AS from_offset,
  coalesce(min(CASE WHEN "timestamp" >= {utc("2025-03-11 12:00:00")} THEN "offset" END), max("offset") + 1) AS until_offset
FROM records GROUP BY topic, "partition"
"""


def slice_ranges(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-09 12:00:00",
    end: str = "2025-03-11 12:00:00",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
    tz: str = "UTC",
) -> DataFrame:
    """Which offset range of each partition a time slice covers; payloads are not read."""
    ranges = slicing.slice_ranges(
        read_table(spark, tables_dir, "records"), start_time=start, end_time=end, time_format=time_format, tz=tz
    )
    return ranges.select(*TP, "from_offset", "until_offset")


_SNAP_SPAN = """
o AS (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots),
s AS (
  SELECT DISTINCT s.topic, s."partition", s.begin_offset, s.end_offset, o.taken_at, o.snapshot_id
  FROM offset_snapshots s JOIN o USING (snapshot_id)
),
span AS (
  SELECT topic, "partition",
         arg_min(begin_offset, (taken_at, snapshot_id)) AS first_begin,
         arg_min(end_offset, (taken_at, snapshot_id)) AS first_end,
         arg_max(end_offset, (taken_at, snapshot_id)) AS last_end
  FROM s GROUP BY topic, "partition"
)"""

# Records written between each partition's earliest and latest snapshot.
FETCH_RANGES_SQL = f"""
WITH {_SNAP_SPAN}
SELECT DISTINCT r.topic, r."partition", r."offset"
FROM records r JOIN span USING (topic, "partition")
WHERE r."offset" >= span.first_end AND r."offset" < span.last_end
"""


def fetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records each partition gained between its earliest and latest broker snapshot."""
    span = snapshots.span_per_partition(read_table(spark, tables_dir, "offset_snapshots"))
    ranges = span.select(*TP, F.col("first_end").alias("from_offset"), F.col("last_end").alias("until_offset"))
    recs = slicing.fetch_ranges(read_table(spark, tables_dir, "records"), ranges)
    return recs.select(*RECORD_KEY).distinct()


def _chunks_sql(step: str, count: str) -> str:
    return f"""
WITH e AS (SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM records GROUP BY ALL),
s AS (SELECT *, {step} AS step FROM e),
c AS (SELECT *, {count} AS n_chunks FROM s)
SELECT topic, "partition", CAST(k AS INTEGER) AS chunk,
       CASE WHEN step = 0 THEN b ELSE b + k * step END AS from_offset,
       CASE WHEN step = 0 THEN e ELSE least(b + (k + 1) * step, e) END AS until_offset
FROM c, range(0, n_chunks) t(k)
"""


CHUNKS_BY_FACTOR_SQL = _chunks_sql("(e - b) // 3", "CASE WHEN step = 0 THEN 1 ELSE (e - b + step - 1) // step END")
CHUNKS_BY_SIZE_SQL = _chunks_sql("1000", "(e - b + step - 1) // step")


def _extent_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    ext = extents.log_extents(read_table(spark, tables_dir, "records"), count_records=False)
    return ext.select(*TP, F.col("begin_offset").alias("from_offset"), F.col("end_offset").alias("until_offset"))


def chunks_by_factor(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Each partition's offset range cut into about ``factor`` chunks."""
    return chunks.split_ranges(_extent_ranges(spark, tables_dir), factor=factor)


def chunks_by_size(spark: SparkSession, tables_dir: str, max_size: int = 1000) -> DataFrame:
    """Each partition's offset range cut into chunks of at most ``max_size`` offsets."""
    return chunks.split_ranges(_extent_ranges(spark, tables_dir), max_size=max_size)


CHUNKED_SCAN_SQL = """
WITH e AS (SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM records GROUP BY ALL),
s AS (SELECT *, (e - b) // 2 AS step FROM e)
SELECT DISTINCT r.topic, r."partition", r."offset",
       CAST(CASE WHEN step = 0 THEN 0 ELSE (r."offset" - b) // step END AS INTEGER) AS chunk
FROM records r JOIN s USING (topic, "partition")
"""


def chunked_scan(spark: SparkSession, tables_dir: str, factor: int = 2) -> DataFrame:
    """Read the log with each partition's range split into chunks, one task per chunk.

    The result has one partition per chunk; each record carries its ``chunk``.
    """
    records = read_table(spark, tables_dir, "records")
    ranges = extents.log_extents(records, count_records=False).select(
        *TP, F.col("begin_offset").alias("from_offset"), F.col("end_offset").alias("until_offset")
    )
    return chunks.rebalance(records.select(*RECORD_KEY), ranges, factor=factor).select(*RECORD_KEY, "chunk")


def scan_topic_text(spark: SparkSession, tables_dir: str, topic: str = "audit.trail", factor: int = 2) -> DataFrame:
    """One topic read from earliest to latest with ``factor`` read tasks per partition, as text."""
    records = select_partitions(read_table(spark, tables_dir, "records"), topics=topic)
    ranges = slicing.slice_ranges(records, start_offsets="earliest", end_offsets="latest")
    spread = chunks.rebalance(records.select(*RECORD_KEY, "value"), ranges, factor=factor)
    return spread.select(*RECORD_KEY, as_text("value").alias("text_value"))


SCAN_TOPIC_TEXT_VALID_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS text_value FROM records
WHERE topic = 'audit.trail' AND (value IS NULL OR try(decode(value)) IS NOT NULL)
"""

IDLE_PARTITIONS_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", max("timestamp") AS ts FROM records GROUP BY ALL)
SELECT topic, "partition", max(ts) AS last_timestamp, count(*) AS records
FROM r GROUP BY topic, "partition" HAVING max(ts) < {utc("2025-03-10 00:00:00")}
"""


def idle_partitions(
    spark: SparkSession, tables_dir: str, since: str = "2025-03-10 00:00:00", time_format: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC"
) -> DataFrame:
    """Partitions with nothing at or after a time (a start-time slice reads them whole)."""
    micros = parse_time_micros(spark, since, time_format, tz)
    return checks.idle_partitions(read_table(spark, tables_dir, "records"), micros)
