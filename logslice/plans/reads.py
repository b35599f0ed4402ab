"""Jobs that read, select, decode, search and audit the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.text import as_text
from logslice.functions.times import parse_time_micros, time_literal
from logslice.operators import audit
from logslice.operators.extents import distinct_records
from logslice.operators.extents import list_partitions as _list_partitions
from logslice.operators.extents import log_extents as _log_extents
from logslice.operators.selection import select_partitions
from logslice.plans._sql import bytes_contains, utc
from logslice.schema import LOG_COLUMNS, RECORD_KEY
from logslice.sources.logs import read_table

# One row per record of the whole log.
SCAN_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers
FROM records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""


def scan_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every partition, earliest to latest, in the fixed log schema.

    Repeated copies of a record count once; bytes, nulls and headers are unchanged.
    """
    return distinct_records(read_table(spark, tables_dir, "records")).select(*LOG_COLUMNS)


# Records of two topics named in a messy comma list.
SELECT_TOPICS_SQL = """
SELECT DISTINCT topic, "partition", "offset", value FROM records WHERE topic IN ('payments', 'web.clicks')
"""


def select_topics(spark: SparkSession, tables_dir: str, subscribe: str = " payments, web.clicks ,, ") -> DataFrame:
    """Records of the topics in a comma list (trimmed, blanks dropped, exact names)."""
    sel = select_partitions(read_table(spark, tables_dir, "records"), topics=subscribe)
    return distinct_records(sel, ["value"]).select(*RECORD_KEY, "value")


# Records of topics whose whole name matches a pattern.
SELECT_TOPIC_PATTERN_SQL = """
SELECT DISTINCT topic, "partition", "offset" FROM records WHERE regexp_full_match(topic, 'P.*|alerts')
"""


def select_topic_pattern(spark: SparkSession, tables_dir: str, pattern: str = "P.*|alerts") -> DataFrame:
    """Records of topics whose entire name matches ``pattern`` (case-sensitive)."""
    sel = select_partitions(read_table(spark, tables_dir, "records"), pattern=pattern)
    return sel.select(*RECORD_KEY).distinct()


# Records of assigned topic-partitions only.
SELECT_ASSIGNED_SQL = """
SELECT DISTINCT topic, "partition", "offset" FROM records
WHERE (topic = 'web.clicks' AND "partition" IN (0, 3)) OR (topic = 'sensor.raw' AND "partition" = 1)
"""


def select_assigned(
    spark: SparkSession, tables_dir: str, assign: str = '{"web.clicks":[0,3],"sensor.raw":[1]}'
) -> DataFrame:
    """Records of the listed (topic, partition) pairs only."""
    sel = select_partitions(read_table(spark, tables_dir, "records"), assign=assign)
    return sel.select(*RECORD_KEY).distinct()


LIST_PARTITIONS_SQL = """SELECT DISTINCT topic, "partition" FROM records"""


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitions that hold at least one record."""
    return _list_partitions(read_table(spark, tables_dir, "records"))


LOG_EXTENTS_SQL = """
SELECT topic, "partition", min("offset") AS begin_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records
FROM records GROUP BY topic, "partition"
"""


def log_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and one-past-latest offset of each partition, and its distinct records."""
    return _log_extents(read_table(spark, tables_dir, "records"))


# Decoded text of the records whose key and payload are valid UTF-8 (or null).
DECODE_TEXT_VALID_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text
FROM records
WHERE (key IS NULL OR try(decode(key)) IS NOT NULL) AND (value IS NULL OR try(decode(value)) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and payloads as UTF-8 text, one row per record; nulls stay null."""
    recs = distinct_records(read_table(spark, tables_dir, "records"), ["key", "value"])
    return recs.select(*RECORD_KEY, as_text("key").alias("key_text"), as_text("value").alias("value_text"))


SEARCH_PAYLOAD_SQL = f"""
SELECT DISTINCT topic, "partition", "offset" FROM records WHERE {bytes_contains("value", "yes")}
"""


def search_payload(spark: SparkSession, tables_dir: str, like: str = "%yes%") -> DataFrame:
    """Records whose payload matches a case-sensitive ``LIKE`` pattern."""
    hits = audit.search(read_table(spark, tables_dir, "records"), like)
    return hits.select(*RECORD_KEY).distinct()


COUNT_MATCHES_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", bool_or({bytes_contains("value", "timeout")}) AS m
  FROM records GROUP BY ALL
)
SELECT topic, count(*) AS records, sum(CASE WHEN m THEN 1 ELSE 0 END)::BIGINT AS matches FROM r GROUP BY topic
"""


def count_matches(spark: SparkSession, tables_dir: str, text: str = "timeout") -> DataFrame:
    """Per topic, the records and those whose payload contains ``text`` (bytes)."""
    return audit.count_matches(read_table(spark, tables_dir, "records"), text=text)


PAYMENT_SCHEMA = (
    "id BIGINT, account STRING, amount DOUBLE, amount_minor BIGINT, currency STRING, status STRING, at STRING"
)


def decode_json(
    spark: SparkSession, tables_dir: str, topic: str = "payments", schema: str = PAYMENT_SCHEMA
) -> DataFrame:
    """One topic's JSON payloads as typed columns, by field name (case-sensitive).

    Absent or null fields are null; a payload that is not a whole JSON object gives all
    nulls; a field whose JSON type does not fit its column is null.
    """
    from logslice.functions.payload import decode_json as _decode

    recs = distinct_records(select_partitions(read_table(spark, tables_dir, "records"), topics=topic), ["value"])
    return _decode(recs, schema).drop("topic", "value")


KEY_HISTORY_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM records WHERE key = 'acct-7c41d09e5b'::BLOB
"""


def key_history(spark: SparkSession, tables_dir: str, key: str = "acct-7c41d09e5b") -> DataFrame:
    """Every record of one key across all topics and partitions, in time order."""
    return audit.key_history(read_table(spark, tables_dir, "records"), key)


TOMBSTONE_AUDIT_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", bool_or(value IS NULL) AS nv, bool_or(octet_length(value) = 0) AS ev,
         bool_or(key IS NULL) AS nk
  FROM records GROUP BY ALL
)
SELECT topic, count(*) AS records,
       sum(CASE WHEN nv THEN 1 ELSE 0 END)::BIGINT AS null_values,
       sum(CASE WHEN ev THEN 1 ELSE 0 END)::BIGINT AS empty_values,
       sum(CASE WHEN nk THEN 1 ELSE 0 END)::BIGINT AS null_keys
FROM r GROUP BY topic
"""


def tombstone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, tombstones (null payloads), empty payloads and unkeyed records."""
    return audit.tombstone_audit(read_table(spark, tables_dir, "records"))


# Records whose payload bytes are not well-formed UTF-8.
INVALID_UTF8_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST(octet_length(value) AS INTEGER) AS n_bytes
FROM records WHERE value IS NOT NULL AND try(decode(value)) IS NULL
"""


def invalid_utf8_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload is not well-formed UTF-8 text, with its byte length."""
    return audit.invalid_utf8_values(read_table(spark, tables_dir, "records"))


HOT_KEYS_IN_SLICE_SQL = f"""
WITH r AS (
  SELECT DISTINCT key, topic, "partition", "offset" FROM records
  WHERE key IS NOT NULL AND "timestamp" >= {utc("2025-03-10 00:00:00")} AND "timestamp" < {utc("2025-03-12 00:00:00")}
), c AS (SELECT key, count(*) AS records FROM r GROUP BY key)
SELECT key, records, CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank
FROM c ORDER BY records DESC, key ASC LIMIT 10
"""


def hot_keys_in_slice(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-10 00:00:00",
    end: str = "2025-03-12 00:00:00",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
    tz: str = "UTC",
    n: int = 10,
) -> DataFrame:
    """The ``n`` keys with the most records whose timestamp lies in ``[start, end)``."""
    s = parse_time_micros(spark, start, time_format, tz)
    e = parse_time_micros(spark, end, time_format, tz)
    recs = read_table(spark, tables_dir, "records")
    window = recs.where((F.col("timestamp") >= time_literal(s)) & (F.col("timestamp") < time_literal(e)))
    return audit.hot_keys(window, n)


UNLISTED_TOPICS_SQL = """
SELECT topic, 'log_only' AS side FROM (SELECT DISTINCT topic FROM records) WHERE topic NOT IN (SELECT topic FROM topics)
UNION ALL
SELECT topic, 'catalog_only' AS side FROM topics WHERE topic NOT IN (SELECT DISTINCT topic FROM records)
"""


def unlisted_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics in the log but not in the catalogue, and catalogue topics without records."""
    return audit.topics_vs_catalog(read_table(spark, tables_dir, "records"), read_table(spark, tables_dir, "topics"))


# Per catalogue topic: archived records, the oldest usable timestamp, and the records older
# than the time-retention cutoff measured from the latest broker snapshot.
TOPIC_RETENTION_AUDIT_SQL = """
WITH snap AS (SELECT max(taken_at) AS t FROM offset_snapshots),
cat AS (
  SELECT topic, cleanup_policy, retention_ms, created_at,
         CASE WHEN retention_ms IS NOT NULL AND list_contains(list_transform(string_split(coalesce(cleanup_policy, ''), ','), lambda x: trim(x)), 'delete')
              THEN (SELECT t FROM snap) - to_microseconds(retention_ms * 1000) END AS retention_cutoff
  FROM topics
),
r AS (
  SELECT topic, "partition", "offset", min(CASE WHEN timestampType <> -1 THEN "timestamp" END) AS ts
  FROM records GROUP BY topic, "partition", "offset"
),
t AS (SELECT topic, count(*) AS records, min(ts) AS oldest_timestamp FROM r GROUP BY topic)
SELECT c.topic, c.cleanup_policy, c.retention_ms, coalesce(t.records, 0)::BIGINT AS records, t.oldest_timestamp,
       c.retention_cutoff,
       CASE WHEN c.retention_cutoff IS NOT NULL
            THEN (SELECT count(*) FROM r WHERE r.topic = c.topic AND r.ts < c.retention_cutoff) END::BIGINT AS past_retention,
       c.created_at < c.retention_cutoff AND t.oldest_timestamp > c.retention_cutoff AS short_of_retention
FROM cat c LEFT JOIN t USING (topic)
"""


def topic_retention_audit(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per catalogue topic, the archive against the topic's time retention.

    The cutoff is measured from ``as_of`` (UTC ``yyyy-MM-dd HH:mm:ss``), by default the
    time of the latest broker snapshot. It shows which topics' archives hold records the
    broker has already deleted (the only copy left) and which start later than what the
    broker still keeps.
    """
    if as_of is None:
        snaps = read_table(spark, tables_dir, "offset_snapshots")
        micros = snaps.agg(F.unix_micros(F.max("taken_at")).alias("t")).first()["t"]
        if micros is None:
            raise ValueError("no broker snapshots to measure retention from; give as_of")
    else:
        micros = parse_time_micros(spark, as_of, "yyyy-MM-dd HH:mm:ss", "UTC")
    recs = read_table(spark, tables_dir, "records")
    return audit.retention_audit(recs, read_table(spark, tables_dir, "topics"), micros)
