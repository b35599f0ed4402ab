"""Jobs that export, check and resume from saved offsets (bookmarks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.offsets_json import explode_offsets, offsets_map
from logslice.operators import bookmarks as bm
from logslice.operators import slicing, snapshots
from logslice.operators.extents import log_extents
from logslice.schema import RECORD_KEY, TP
from logslice.session import new_work_dir
from logslice.sources.logs import read_table


# Offsets JSON per snapshot: topics in code-point order, partitions numeric, no white space.
EXPORT_BOOKMARK_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, topic, "partition", end_offset FROM offset_snapshots),
t AS (
  SELECT snapshot_id, topic, string_agg('"' || "partition" || '":' || end_offset, ',' ORDER BY "partition") AS parts
  FROM s GROUP BY snapshot_id, topic
)
SELECT snapshot_id, '{' || string_agg(to_json(topic)::VARCHAR || ':{' || parts || '}', ',' ORDER BY topic) || '}' AS offsets
FROM t GROUP BY snapshot_id
"""


def export_bookmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One offsets JSON per broker snapshot, holding each partition's end offset.

    Topics in code-point order, partitions in numeric order, no white space.
    """
    snaps = read_table(spark, tables_dir, "offset_snapshots")
    return bm.to_bookmarks(snaps, ["snapshot_id"], "end_offset")


# Usable bookmarks, each with its named partitions as (topic, partition, o).
_USABLE = """
p AS (
  SELECT bookmark_id, group_name, saved_at, offsets,
         try(json_transform_strict(offsets, '"MAP(VARCHAR, MAP(VARCHAR, JSON))"')) AS m
  FROM bookmarks
),
u AS (
  SELECT * FROM p WHERE m IS NOT NULL AND coalesce(list_bool_and(list_transform(map_values(m),
    lambda im: im IS NOT NULL AND coalesce(list_bool_and(list_transform(map_entries(im),
      lambda e: regexp_full_match(e.key, '[0-9]+') AND json_type(e.value) IN ('BIGINT', 'UBIGINT'))), true))), true)
),
ent AS (
  SELECT bookmark_id, group_name, saved_at, t.key AS topic, CAST(pe.key AS INTEGER) AS "partition",
         CAST(pe.value AS BIGINT) AS o
  FROM u, unnest(map_entries(m)) AS x(t), unnest(map_entries(t.value)) AS y(pe)
),
e AS (SELECT topic, "partition", min("offset") AS b, max("offset") + 1 AS e FROM records GROUP BY ALL)"""

VALIDATE_BOOKMARKS_SQL = f"""
WITH {_USABLE},
w AS (
  SELECT bookmark_id, max(CASE WHEN e.b IS NULL THEN 3 WHEN o NOT IN (-1, -2) AND o < e.b THEN 2
                              WHEN o NOT IN (-1, -2) AND o > e.e THEN 1 ELSE 0 END) AS w
  FROM ent LEFT JOIN e USING (topic, "partition") GROUP BY bookmark_id
)
SELECT p.bookmark_id,
  CASE WHEN p.offsets IS NULL THEN 'null'
       WHEN p.bookmark_id NOT IN (SELECT bookmark_id FROM u) THEN 'bad_json'
       WHEN w.w = 3 THEN 'unknown_partition' WHEN w.w = 2 THEN 'lost' WHEN w.w = 1 THEN 'ahead'
       ELSE 'ok' END AS status
FROM p LEFT JOIN w USING (bookmark_id)
"""


def validate_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every saved bookmark: parseable, known partitions, offsets inside the log."""
    extents = log_extents(read_table(spark, tables_dir, "records"), count_records=False)
    return bm.validate(read_table(spark, tables_dir, "bookmarks"), extents)


BOOKMARK_BACKLOG_SQL = f"""
WITH {_USABLE},
q AS (
  SELECT bookmark_id, topic, "partition", CASE o WHEN -2 THEN e.b WHEN -1 THEN e.e ELSE o END AS from_offset
  FROM ent JOIN e USING (topic, "partition")
),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM records)
SELECT bookmark_id, q.topic, q."partition", from_offset,
       (SELECT count(*) FROM d WHERE d.topic = q.topic AND d."partition" = q."partition" AND d."offset" >= q.from_offset) AS backlog
FROM q
"""


def bookmark_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable bookmark and named partition, how many records lie at or after its offset."""
    return bm.backlog(read_table(spark, tables_dir, "bookmarks"), read_table(spark, tables_dir, "records"))


RESUME_FROM_BOOKMARK_SQL = f"""
WITH {_USABLE},
pick AS (
  SELECT group_name, arg_max(bookmark_id, (saved_at, bookmark_id)) AS bookmark_id FROM u GROUP BY group_name
),
q AS (
  SELECT ent.group_name, topic, "partition", greatest(CASE o WHEN -2 THEN e.b WHEN -1 THEN e.e ELSE o END, e.b) AS f
  FROM ent JOIN pick USING (bookmark_id) JOIN e USING (topic, "partition")
)
SELECT DISTINCT q.group_name, r.topic, r."partition", r."offset"
FROM records r JOIN q USING (topic, "partition") WHERE r."offset" >= q.f
"""


def resume_from_bookmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each consumer group, the records added since its latest usable bookmark."""
    records = read_table(spark, tables_dir, "records")
    extents = log_extents(records, count_records=False)
    ranges = bm.resume_ranges(read_table(spark, tables_dir, "bookmarks"), extents)
    # Copies go before the join, which gives a row for each group, so those rows need no shuffle.
    hits = slicing.join_ranges(records.select(*RECORD_KEY).distinct(), ranges, ["group_name"])
    return hits.select("group_name", *RECORD_KEY)


INCREMENTAL_READS_BY_SNAPSHOT_SQL = """
WITH o AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY taken_at, snapshot_id) AS seq
  FROM (SELECT DISTINCT snapshot_id, taken_at FROM offset_snapshots)
), s AS (SELECT DISTINCT o.seq, s.snapshot_id, topic, "partition", begin_offset, end_offset FROM offset_snapshots s JOIN o USING (snapshot_id)),
rg AS (
  SELECT cur.snapshot_id, cur.seq, cur.topic, cur."partition", coalesce(prev.end_offset, cur.begin_offset) AS f, cur.end_offset AS u
  FROM s cur LEFT JOIN s prev ON prev.seq = cur.seq - 1 AND prev.topic = cur.topic AND prev."partition" = cur."partition"
),
hit AS (
  SELECT DISTINCT rg.snapshot_id, rg.seq, r.topic, r."partition", r."offset"
  FROM records r JOIN rg USING (topic, "partition") WHERE r."offset" >= rg.f AND r."offset" < rg.u
)
SELECT arg_min(snapshot_id, seq) AS snapshot_id, topic, "partition", "offset" FROM hit GROUP BY topic, "partition", "offset"
"""


def incremental_reads_by_snapshot(spark: SparkSession, tables_dir: str, bookmark_dir: str | None = None) -> DataFrame:
    """Read the log in rounds, one per broker snapshot, each resuming from the previous round's bookmark.

    Round k reads, per partition listed in snapshot k, from the offset saved by round k-1
    (or, for the first round or a new partition, its begin offset in snapshot k) up to its
    end offset in snapshot k, and saves snapshot k's end offsets as the next bookmark. All
    bookmarks are exported and stored first, then every round's range is derived from the
    stored bookmark of the round before, and the rounds are read together in one pass. A
    record falling in more than one round is read in the earliest.
    """
    snaps = read_table(spark, tables_dir, "offset_snapshots")
    order = snapshots.snapshot_order(snaps)
    saved = bm.to_bookmarks(snaps, ["snapshot_id"], "end_offset")
    out = bookmark_dir or new_work_dir(spark, "round-bookmarks")
    saved.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out).withColumn("_map", offsets_map("offsets"))
    resume = explode_offsets(stored.join(order, on="snapshot_id"), "_map", ["seq"]).select(
        (F.col("seq") + 1).alias("seq"), *TP, F.col("offset").alias("resume_from")
    )
    rounds = snaps.select("snapshot_id", *TP, "begin_offset", "end_offset").distinct().join(order, on="snapshot_id")
    ranges = rounds.join(resume, on=["seq", *TP], how="left").select(
        "snapshot_id",
        "seq",
        *TP,
        F.coalesce("resume_from", "begin_offset").alias("from_offset"),
        F.col("end_offset").alias("until_offset"),
    )
    keys = read_table(spark, tables_dir, "records").select(*RECORD_KEY)
    hits = slicing.join_ranges(keys, ranges, ["snapshot_id", "seq"])
    first = hits.groupBy(*RECORD_KEY).agg(F.min_by("snapshot_id", "seq").alias("snapshot_id"))
    return first.select("snapshot_id", *RECORD_KEY)
