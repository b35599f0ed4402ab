"""Jobs that follow the log as a stream over the records table's folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators import bookmarks as bm
from logslice.operators import snapshots
from logslice.operators.extents import log_extents
from logslice.plans.integrity import FIND_LATE_RECORDS_SQL
from logslice.schema import RECORD_KEY, TP
from logslice.session import is_folder, new_work_dir
from logslice.sources.logs import read_table
from logslice.streaming.stream import (
    read_late_records,
    read_log_stream,
    run_to_end,
    running_match_counts,
    stream_log as _stream_log,
    write_late_records,
    write_log_stream,
    write_snapshots,
)


def records_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records table, one file or a folder of files, read as a stream."""
    path = f"{tables_dir}/records.parquet"
    if is_folder(spark, path):
        return read_log_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_log_stream(spark, tables_dir, file_filter="records.parquet", max_files_per_trigger=max_files_per_trigger)


def _run_into_folder(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    run_to_end(write_log_stream(stream, f"{work}/out", f"{work}/checkpoint", partition_by=()))
    return spark.read.parquet(f"{work}/out")


# Records of two topics at or after their end offsets in the earliest snapshot.
STREAM_LOG_SQL = """
WITH o AS (SELECT snapshot_id FROM (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots) ORDER BY taken_at, snapshot_id LIMIT 1),
s AS (SELECT DISTINCT topic, "partition", end_offset FROM offset_snapshots WHERE snapshot_id = (SELECT snapshot_id FROM o))
SELECT r.topic, r."partition", r."offset", r.value
FROM records r LEFT JOIN s USING (topic, "partition")
WHERE r.topic IN ('payments', 'web.clicks') AND (s.end_offset IS NULL OR r."offset" >= s.end_offset)
"""


def stream_log(spark: SparkSession, tables_dir: str, topics: str = "payments,web.clicks") -> DataFrame:
    """Follow selected topics from the end offsets of the earliest broker snapshot.

    Partitions absent from that snapshot start at their earliest offset. Rows repeated
    in the input appear as often as there.
    """
    first = snapshots.earliest_snapshot(read_table(spark, tables_dir, "offset_snapshots"))
    start = first.select(*TP, F.col("end_offset").alias("offset")).distinct()
    followed = _stream_log(records_stream(spark, tables_dir), topics=topics, start_offsets=start)
    out = _run_into_folder(spark, followed.select(*RECORD_KEY, "value"), "stream-log")
    return out.select(*RECORD_KEY, "value")


STREAM_COUNT_MATCHES_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", bool_or(regexp_matches(hex(value), '^(..)*?4552524F52')) AS m
  FROM records GROUP BY ALL
)
SELECT topic, sum(CASE WHEN m THEN 1 ELSE 0 END)::BIGINT AS matches FROM r GROUP BY topic
"""


def stream_count_matches(spark: SparkSession, tables_dir: str, text: str = "ERROR") -> DataFrame:
    """A checkpointed running count, per topic, of distinct records containing ``text``."""
    work = new_work_dir(spark, "stream-counts")
    counts = running_match_counts(records_stream(spark, tables_dir), text)
    run_to_end(write_snapshots(counts, f"{work}/counts", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/counts").select("topic", "matches")


# Input rows of the partitions named by the group's latest usable bookmark, from its offsets.
STREAM_RESUME_FROM_BOOKMARK_SQL = """
WITH p AS (
  SELECT bookmark_id, saved_at, try(json_transform_strict(offsets, '"MAP(VARCHAR, MAP(VARCHAR, JSON))"')) AS m
  FROM bookmarks WHERE group_name = 'audit-mirror'
),
u AS (
  SELECT * FROM p WHERE m IS NOT NULL AND coalesce(list_bool_and(list_transform(map_values(m),
    lambda im: im IS NOT NULL AND coalesce(list_bool_and(list_transform(map_entries(im),
      lambda e: regexp_full_match(e.key, '[0-9]+') AND json_type(e.value) IN ('BIGINT', 'UBIGINT'))), true))), true)
),
pick AS (SELECT * FROM u ORDER BY saved_at DESC, bookmark_id DESC LIMIT 1),
ent AS (
  SELECT t.key AS topic, CAST(pe.key AS INTEGER) AS "partition", CAST(pe.value AS BIGINT) AS o
  FROM pick, unnest(map_entries(m)) AS x(t), unnest(map_entries(t.value)) AS y(pe)
),
e AS (SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM records GROUP BY ALL),
q AS (SELECT topic, "partition", greatest(CASE o WHEN -2 THEN b WHEN -1 THEN e ELSE o END, b) AS f FROM ent JOIN e USING (topic, "partition"))
SELECT r.topic, r."partition", r."offset" FROM records r JOIN q USING (topic, "partition") WHERE r."offset" >= q.f
"""


def stream_resume_from_bookmark(spark: SparkSession, tables_dir: str, group: str = "audit-mirror") -> DataFrame:
    """A stream of the partitions named by one group's latest usable bookmark, from its offsets.

    Markers are resolved against the log as it is when the stream starts; offsets below
    a partition's beginning start at the beginning.
    """
    records = read_table(spark, tables_dir, "records")
    extents = log_extents(records, count_records=False)
    mine = read_table(spark, tables_dir, "bookmarks").where(F.col("group_name") == group)
    ranges = bm.resume_ranges(mine, extents)
    start = ranges.select(*TP, F.col("from_offset").alias("offset"))
    pairs = [(r["topic"], r["partition"]) for r in start.select(*TP).collect()]
    if not pairs:
        return spark.createDataFrame([], "topic string, partition int, offset bigint")
    assign = {}
    for t, p in pairs:
        assign.setdefault(t, []).append(p)
    followed = _stream_log(records_stream(spark, tables_dir), assign=assign, start_offsets=start)
    return _run_into_folder(spark, followed.select(*RECORD_KEY), "stream-bookmark").select(*RECORD_KEY)


# The stream reports the same late records as one batch pass over the whole table.
STREAM_LATE_RECORDS_SQL = FIND_LATE_RECORDS_SQL


def stream_late_records(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Late records found by following the records table as a stream, batch by batch.

    Files may arrive in any order: a batch with earlier offsets has the later blocks of its
    partitions checked again.
    """
    work = new_work_dir(spark, "stream-late")
    stream = records_stream(spark, tables_dir, max_files_per_trigger)
    run_to_end(write_late_records(stream, f"{work}/late", f"{work}/state", f"{work}/checkpoint"))
    return read_late_records(spark, f"{work}/late")
