"""Jobs that check the log and the offsets asked of it against the broker's snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators import checks, slicing, snapshots
from logslice.operators.extents import log_extents
from logslice.operators.selection import select_partitions
from logslice.plans.offsets import _SNAP_SPAN
from logslice.schema import RECORD_KEY, TP
from logslice.session import new_work_dir
from logslice.sources.logs import read_table

log_ = logging.getLogger(__name__)

CHECK_OFFSET_COVERAGE_SQL = """
WITH sel AS (
  SELECT DISTINCT topic, "partition" FROM records
  WHERE (topic = 'payments' AND "partition" IN (0, 1, 2)) OR (topic = 'alerts' AND "partition" IN (0, 1))
), named(topic, "partition") AS (
  VALUES ('payments', 0), ('payments', 2), ('alerts', 0), ('alerts', 1), ('alerts', 9)
)
SELECT topic, "partition", 'missing' AS problem FROM (SELECT * FROM sel EXCEPT SELECT * FROM named)
UNION ALL
SELECT topic, "partition", 'unknown' AS problem FROM (SELECT * FROM named EXCEPT SELECT * FROM sel)
"""


def check_offset_coverage(
    spark: SparkSession,
    tables_dir: str,
    assign: str = '{"payments":[0,1,2],"alerts":[0,1]}',
    offsets: str = '{"payments":{"0":5,"2":7},"alerts":{"0":1,"1":2,"9":3}}',
) -> DataFrame:
    """Selected partitions that explicit offsets omit, and offsets entries not selected."""
    return checks.offset_coverage(read_table(spark, tables_dir, "records"), offsets, assign=assign)


_EDGES = """
o AS (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots),
first_id AS (SELECT snapshot_id FROM o ORDER BY taken_at, snapshot_id LIMIT 1),
last_id AS (SELECT snapshot_id FROM o ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1),
a AS (SELECT DISTINCT topic, "partition" FROM offset_snapshots WHERE snapshot_id = (SELECT snapshot_id FROM first_id)),
z AS (SELECT DISTINCT topic, "partition" FROM offset_snapshots WHERE snapshot_id = (SELECT snapshot_id FROM last_id))"""

CHECK_PARTITION_DRIFT_SQL = f"""
WITH {_EDGES}
SELECT topic, "partition", 'added' AS change FROM (SELECT * FROM z EXCEPT SELECT * FROM a)
UNION ALL
SELECT topic, "partition", 'removed' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM z)
"""


def check_partition_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions in only one of the earliest and the latest broker snapshot."""
    snaps = read_table(spark, tables_dir, "offset_snapshots")
    return checks.partition_drift(snapshots.earliest_snapshot(snaps), snapshots.latest_snapshot(snaps))


PARTITION_DRIFT_OVER_SNAPSHOTS_SQL = """
WITH o AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY taken_at, snapshot_id) AS seq
  FROM (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots)
), m AS (SELECT DISTINCT s.snapshot_id, topic, "partition", seq FROM offset_snapshots s JOIN o USING (snapshot_id))
SELECT cur.snapshot_id, cur.topic, cur."partition", 'added' AS change
FROM m cur WHERE cur.seq > 1 AND NOT EXISTS (
  SELECT 1 FROM m p WHERE p.seq = cur.seq - 1 AND p.topic = cur.topic AND p."partition" = cur."partition")
UNION ALL
SELECT nxt.snapshot_id, p.topic, p."partition", 'removed' AS change
FROM m p JOIN o nxt ON nxt.seq = p.seq + 1
WHERE NOT EXISTS (
  SELECT 1 FROM m c WHERE c.seq = p.seq + 1 AND c.topic = p.topic AND c."partition" = p."partition")
"""


def partition_drift_over_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions appearing or disappearing between every pair of consecutive snapshots."""
    return snapshots.membership_changes(read_table(spark, tables_dir, "offset_snapshots"))


CHECK_DATA_LOSS_SQL = f"""
WITH {_SNAP_SPAN},
e AS (SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM records GROUP BY ALL),
j AS (SELECT span.topic, span."partition", first_begin AS f, last_end AS u, b, e FROM span LEFT JOIN e USING (topic, "partition"))
SELECT topic, "partition", 'head' AS side, f AS lost_from, least(b, u) AS lost_until FROM j WHERE b IS NOT NULL AND f < b AND f < least(b, u)
UNION ALL
SELECT topic, "partition", 'tail' AS side, greatest(e, f) AS lost_from, u AS lost_until FROM j WHERE b IS NOT NULL AND u > e AND greatest(e, f) < u
UNION ALL
SELECT topic, "partition", 'all' AS side, f AS lost_from, u AS lost_until FROM j WHERE b IS NULL AND f < u
"""


def _snapshot_requests(snaps: DataFrame) -> DataFrame:
    span = snapshots.span_per_partition(snaps)
    return span.select(*TP, F.col("first_begin").alias("from_offset"), F.col("last_end").alias("until_offset"))


def check_data_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets the broker reported over the span that the archive lacks at a partition's head or tail."""
    records = read_table(spark, tables_dir, "records")
    requested = _snapshot_requests(read_table(spark, tables_dir, "offset_snapshots"))
    return checks.data_loss(log_extents(records, count_records=False), requested)


FIND_OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
n AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until FROM n WHERE "offset" - prev > 1
"""


def find_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return checks.offset_gaps(read_table(spark, tables_dir, "records"))


FIND_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM records GROUP BY ALL HAVING count(*) > 1
"""


def find_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once, with their number of copies."""
    return checks.duplicate_records(read_table(spark, tables_dir, "records"))


FIND_LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records WHERE "timestampType" <> -1),
n AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM d
)
SELECT topic, "partition", "offset", "timestamp", epoch_ms(before) - epoch_ms("timestamp") AS lag_ms
FROM n WHERE "timestamp" < before
"""


def find_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose timestamp is earlier than that of a record before them in their partition."""
    return checks.late_records(read_table(spark, tables_dir, "records"))


EMPTY_PARTITIONS_SQL = """
WITH o AS (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots),
last_id AS (SELECT snapshot_id FROM o ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1),
z AS (SELECT DISTINCT topic, "partition", begin_offset, end_offset FROM offset_snapshots
      WHERE snapshot_id = (SELECT snapshot_id FROM last_id)),
present AS (SELECT DISTINCT topic, "partition" FROM records)
SELECT z.topic, z."partition", begin_offset, end_offset, present.topic IS NOT NULL AS archived
FROM z LEFT JOIN present USING (topic, "partition")
WHERE begin_offset = end_offset OR present.topic IS NULL
"""


def empty_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the latest snapshot that are empty there or have nothing archived."""
    snaps = read_table(spark, tables_dir, "offset_snapshots")
    return checks.empty_partitions(snapshots.latest_snapshot(snaps), read_table(spark, tables_dir, "records"))


SLICE_TOLERATE_LOSS_SQL = f"""
WITH {_SNAP_SPAN}
SELECT DISTINCT r.topic, r."partition", r."offset"
FROM records r JOIN span USING (topic, "partition")
WHERE r.topic = 'app.logs' AND r."offset" >= span.first_begin AND r."offset" < span.last_end
"""


def slice_tolerate_loss(
    spark: SparkSession, tables_dir: str, topic: str = "app.logs", report_dir: str | None = None
) -> DataFrame:
    """Read what survives of the range the broker reported for a topic; report what was lost.

    The request per partition runs from its begin offset in the earliest snapshot listing
    it to its end offset in the latest. Lost head and tail pieces are written as a side
    output to ``report_dir`` (by default a fresh folder under the session's work folder).
    """
    records = select_partitions(read_table(spark, tables_dir, "records"), topics=topic)
    snaps = select_partitions(read_table(spark, tables_dir, "offset_snapshots"), topics=topic)
    got, lost = slicing.fetch_tolerating_loss(records, _snapshot_requests(snaps))
    out = report_dir or new_work_dir(spark, "lost-ranges")
    lost.write.mode("overwrite").parquet(out)
    log_.info("lost ranges of %s written to %s", topic, out)
    return got.select(*RECORD_KEY).distinct()


SLICE_WITH_BROKER_EXTENTS_SQL = """
WITH o AS (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots),
last_id AS (SELECT snapshot_id FROM o ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1),
z AS (SELECT DISTINCT topic, "partition", begin_offset, end_offset FROM offset_snapshots
      WHERE snapshot_id = (SELECT snapshot_id FROM last_id) AND topic = 'payments')
SELECT DISTINCT r.topic, r."partition", r."offset"
FROM records r JOIN z USING (topic, "partition")
WHERE r."offset" >= greatest(begin_offset, end_offset - 50) AND r."offset" < end_offset
"""


def slice_with_broker_extents(spark: SparkSession, tables_dir: str, topic: str = "payments", recent: int = 50) -> DataFrame:
    """The last ``recent`` offsets of each partition, bounds taken from the latest broker snapshot."""
    records = read_table(spark, tables_dir, "records")
    latest = snapshots.latest_snapshot(read_table(spark, tables_dir, "offset_snapshots"))
    ext = latest.select(*TP, "begin_offset", "end_offset").distinct()
    sliced = slicing.slice_log(records, topics=topic, recent=recent, extents=ext, dedupe=False)
    return sliced.select(*RECORD_KEY).distinct()

