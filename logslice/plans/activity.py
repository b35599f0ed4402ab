"""Jobs that follow accounts, keys, consumer groups and services over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.payload import decode_json
from logslice.functions.strict_json import field_types
from logslice.functions.text import as_text
from logslice.operators import state
from logslice.operators.time_index import check_lookups
from logslice.plans.bookmarks import _USABLE
from logslice.schema import RECORD_KEY, TP
from logslice.sources.logs import read_table

_FAILED = """
j AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp", try(json(try(decode(value)))) AS j FROM records),
failed AS (
  SELECT * FROM j WHERE topic = 'payments' AND key IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.status') = 'VARCHAR' AND j ->> '$.status' = 'failed'
)"""


def failed_payments(records: DataFrame) -> DataFrame:
    """Records of failed payments that name an account by their key. Repeated rows stay repeated."""
    payments = records.where((F.col("topic") == "payments") & F.col("key").isNotNull())
    return decode_json(payments.select(*RECORD_KEY, "key", "timestamp", "value"), "status STRING").where("status = 'failed'").drop("status", "value")


CLICKS_BEFORE_FAILED_PAYMENTS_SQL = f"""
WITH {_FAILED}
SELECT f."partition", f."offset", count(c."offset") AS clicks,
  arg_max(CASE WHEN json_type(c.j) = 'OBJECT' AND json_type(c.j, '$.page') = 'VARCHAR' THEN {{'p': c.j ->> '$.page'}} ELSE {{'p': NULL}} END,
          (c."timestamp", c."partition", c."offset"))['p'] AS last_page
FROM failed f LEFT JOIN j c ON c.topic = 'web.clicks' AND c.key = f.key
  AND c."timestamp" >= f."timestamp" - INTERVAL 1 HOUR AND c."timestamp" < f."timestamp"
GROUP BY f."partition", f."offset"
"""


def clicks_before_failed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failed payment, the clicks of the same account in the hour before and the last page it saw."""
    records = read_table(spark, tables_dir, "records")
    clicks = records.where((F.col("topic") == "web.clicks") & F.col("key").isNotNull()).select(*RECORD_KEY, "key", "timestamp", "value")
    clicks = decode_json(clicks, "page STRING").drop("value").dropDuplicates(RECORD_KEY)
    found = state.events_before(failed_payments(records).dropDuplicates(RECORD_KEY), clicks, 3_600, "page")
    return found.select("partition", "offset", F.col("events").alias("clicks"), F.col("last").alias("last_page"))


COMPACTED_TOPIC_STATE_SQL = """
SELECT topic, "partition", key, "offset", value FROM (
  SELECT DISTINCT topic, "partition", key, "offset", value FROM records
  WHERE key IS NOT NULL AND topic IN (SELECT topic FROM topics WHERE list_contains(list_transform(split(cleanup_policy, ','), lambda x: trim(x)), 'compact'))
) QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""


def compacted_topic_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every key of the compacted topics in the catalogue."""
    topics = read_table(spark, tables_dir, "topics")
    compacted = topics.where(F.array_contains(F.transform(F.split("cleanup_policy", ","), F.trim), "compact")).select("topic")
    return state.latest_by_key(read_table(spark, tables_dir, "records").join(compacted, "topic", "left_semi"))


CONSUMER_LAG_OVER_TIME_SQL = f"""
WITH {_USABLE},
l AS (
  SELECT ent.group_name, s.snapshot_id, s.topic, s."partition", s.begin_offset AS b, s.end_offset AS e,
    arg_max({{'id': ent.bookmark_id, 'o': ent.o}}, (ent.saved_at, ent.bookmark_id)) AS k
  FROM offset_snapshots s JOIN ent ON ent.topic = s.topic AND ent."partition" = s."partition" AND ent.saved_at <= s.taken_at
  GROUP BY ALL
)
SELECT group_name, snapshot_id, topic, "partition", k['id'] AS bookmark_id,
  greatest(0, least(e - b, e - CASE k['o'] WHEN -2 THEN b WHEN -1 THEN e ELSE k['o'] END)) AS lag
FROM l
"""


def consumer_lag_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group was behind the broker at every snapshot, by partition."""
    return state.lag_over_time(read_table(spark, tables_dir, "bookmarks"), read_table(spark, tables_dir, "offset_snapshots"))


SERVICE_HEALTH_BY_HOUR_SQL = r"""
WITH w AS (
  SELECT DISTINCT "partition", "offset", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
    list_filter(regexp_split_to_array(split(decode(value), chr(10))[1], ' +'), lambda x: x <> '') AS w
  FROM records WHERE topic = 'app.logs' AND value IS NOT NULL
), p AS (
  SELECT hour, w[3][2:-2] AS service, w[2] = 'ERROR' AS error, try_cast(regexp_extract(w[-1], '^took=([0-9]+)ms$', 1) AS BIGINT) AS ms
  FROM w WHERE regexp_full_match(w[3], '\[.*\]')
)
SELECT hour, service, count(*) AS lines, count(*) FILTER (error) AS errors, quantile_disc(ms, 0.95) AS p95_ms FROM p GROUP BY ALL
"""


def service_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines, errors and the 95th percentile of request times of each service and hour.

    Only the first line of a record is read: time, level, ``[service]`` and more words, the last being ``took=<digits>ms``.
    """
    logs = read_table(spark, tables_dir, "records").where("topic = 'app.logs'")
    words = F.filter(F.split(F.substring_index(as_text("value"), "\n", 1), " +"), lambda w: w != "")
    logs = logs.select(*RECORD_KEY, F.window("timestamp", "1 hour")["start"].alias("hour"), words.alias("words"))
    service = F.regexp_extract(F.get("words", F.lit(2)), r"(?s)^\[(.*)\]$", 1)
    logs = logs.where(F.get("words", F.lit(2)).rlike(r"(?s)^\[.*\]$"))
    took = F.regexp_extract(F.element_at("words", -1), r"^took=([0-9]+)ms$", 1).try_cast("long")
    lines = state.distinct_by_record(logs, "hour", service.alias("service"), (F.get("words", F.lit(1)) == "ERROR").alias("error"), took.alias("ms"))
    by = ["hour", "service"]
    counts = lines.groupBy(*by, "ms").agg(F.count("*").alias("n"), F.count_if("error").alias("errors"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("lines"), F.sum("errors").alias("errors"))
    found = totals.join(state.percentile_from_counts(counts, by, "ms", 95), by, "left")
    return found.select("hour", "service", "lines", "errors", F.col("percentile").alias("p95_ms"))


PROFILE_JSON_FIELDS_SQL = """
WITH j AS (
  SELECT DISTINCT topic, "partition", "offset", try(json(try(decode(value)))) AS j FROM records
  WHERE value IS NOT NULL AND topic IN (SELECT topic FROM topics WHERE value_format = 'json')
), f AS (
  SELECT topic, unnest(json_keys(j)) AS field, j FROM j WHERE json_type(j) = 'OBJECT'
), t AS (
  SELECT topic, field, CASE json_type(j -> ('$."' || field || '"')) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM f
)
SELECT topic, field, type, count(*) AS records FROM t GROUP BY ALL
UNION ALL
SELECT topic, NULL, 'invalid', count(*) FROM j WHERE coalesce(json_type(j), '') <> 'OBJECT' GROUP BY topic
"""


def profile_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-level fields and their types in the payloads of each JSON topic, before anyone has written a schema.

    Payloads that are not one whole JSON object count as ``invalid``.
    """
    topics = read_table(spark, tables_dir, "topics").where("value_format = 'json'").select("topic")
    payloads = read_table(spark, tables_dir, "records").where("value is not null").join(topics, "topic", "left_semi")
    types = F.when(F.is_valid_utf8(as_text("value")), field_types(as_text("value")))
    invalid = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("invalid").alias("value")))
    fields = F.coalesce(F.map_entries(types), invalid)
    found = state.distinct_by_record(payloads, fields.alias("fields")).select("topic", F.explode("fields").alias("f"))
    return found.groupBy("topic", F.col("f.key").alias("field"), F.col("f.value").alias("type")).agg(F.count("*").alias("records"))


CHECK_TIME_LOOKUPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records),
a AS (
  SELECT l.lookup_id, l.found_offset, s.begin_offset AS b, min(r."offset") AS archive_offset
  FROM time_lookups l LEFT JOIN offset_snapshots s USING (snapshot_id, topic, "partition")
  LEFT JOIN r ON r.topic = l.topic AND r."partition" = l."partition" AND r."offset" >= s.begin_offset AND r."offset" < s.end_offset AND r."timestamp" >= l.target_time
  GROUP BY ALL
), h AS (SELECT lookup_id FROM time_lookups l SEMI JOIN r ON r.topic = l.topic AND r."partition" = l."partition" AND r."offset" = l.found_offset)
SELECT lookup_id, archive_offset,
  CASE WHEN b IS NULL THEN 'no_snapshot' WHEN found_offset IS NOT NULL AND lookup_id NOT IN (SELECT lookup_id FROM h) THEN 'not_archived'
       WHEN found_offset IS NOT DISTINCT FROM archive_offset THEN 'agree' ELSE 'differs' END AS status
FROM a
"""


def check_time_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every answer of the broker to a time lookup against the archived records."""
    lookups, snapshots = (read_table(spark, tables_dir, name) for name in ("time_lookups", "offset_snapshots"))
    return check_lookups(read_table(spark, tables_dir, "records"), lookups, snapshots)


# Latest snapshot's partitions with the archived part that continues from their beginning, and the slowest group's position.
SAFE_BROKER_DELETES_SQL = f"""
WITH {_USABLE},
s AS (SELECT DISTINCT topic, "partition", begin_offset AS b, end_offset AS e FROM offset_snapshots
  WHERE snapshot_id = (SELECT snapshot_id FROM offset_snapshots ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1)),
g AS (SELECT group_name, topic, "partition", arg_max(o, (saved_at, bookmark_id)) AS o FROM ent GROUP BY ALL),
q AS (SELECT topic, "partition", group_name, least(greatest(CASE o WHEN -2 THEN s.b WHEN -1 THEN s.e ELSE o END, s.b), s.e) AS p FROM g JOIN s USING (topic, "partition")),
m AS (SELECT topic, "partition", min(p) AS group_limit, arg_min(group_name, (p, group_name)) AS slowest_group FROM q GROUP BY ALL),
a AS (SELECT s.topic, s."partition", least(greatest(CASE WHEN e.b IS NULL OR e.b > s.b THEN s.b ELSE e.e END, s.b), s.e) AS archive_limit
  FROM s LEFT JOIN e USING (topic, "partition"))
SELECT topic, "partition", archive_limit, group_limit, slowest_group, least(archive_limit, group_limit) AS delete_before
FROM a LEFT JOIN m USING (topic, "partition")
"""


def safe_broker_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to which offset each partition can be deleted on the broker: everything below is archived and read by all groups."""
    return state.deletable_offsets(*(read_table(spark, tables_dir, name) for name in ("offset_snapshots", "records", "bookmarks")))
