"""Audits of a log's contents: payload matches, tombstones, invalid text, hot keys.

Each audit first reduces every record to a few narrow columns (keys and flags), removes
repeated copies on those, and only then aggregates. Aggregates have a partial step, so a
key or topic that holds a third of all rows still sends one row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logslice.functions.text import contains_bytes, is_invalid_utf8, like_bytes
from logslice.schema import RECORD_KEY


def _flags_per_record(log: DataFrame, **flags) -> DataFrame:
    """One row per record with boolean ``flags``; copies of a record are identical, so max() merges them."""
    narrow = log.select(*RECORD_KEY, *[c.alias(n) for n, c in flags.items()])
    return narrow.groupBy(*RECORD_KEY).agg(*[F.max(n).alias(n) for n in flags])


def count_matches(log: DataFrame, text: str | None = None, like: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Per group (default: topic), ``records`` and the ``matches`` among them.

    A match is a payload containing ``text`` (bytes) or matching the ``LIKE`` pattern
    ``like``, case-sensitively. Null payloads count as records and never match.
    """
    if (text is None) == (like is None):
        raise ValueError("give exactly one of text or like")
    pred = contains_bytes("value", text) if text is not None else like_bytes("value", like)
    by = by or ["topic"]
    per = _flags_per_record(log, _m=pred)
    return per.groupBy(*by).agg(
        F.count("*").alias("records"), F.sum(F.col("_m").cast("bigint")).alias("matches")
    )


def search(log: DataFrame, like: str) -> DataFrame:
    """Records whose payload matches a case-sensitive ``LIKE`` pattern (bytes)."""
    return log.where(like_bytes("value", like))


def tombstone_audit(log: DataFrame) -> DataFrame:
    """Per topic: records, null payloads (tombstones), empty payloads, unkeyed records."""
    per = _flags_per_record(
        log,
        _nv=F.col("value").isNull(),
        _ev=F.coalesce(F.length("value") == 0, F.lit(False)),
        _nk=F.col("key").isNull(),
    )
    return per.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.sum(F.col("_nv").cast("bigint")).alias("null_values"),
        F.sum(F.col("_ev").cast("bigint")).alias("empty_values"),
        F.sum(F.col("_nk").cast("bigint")).alias("null_keys"),
    )


def invalid_utf8_values(log: DataFrame) -> DataFrame:
    """Records whose non-null payload is not well-formed UTF-8, with its length in bytes."""
    bad = log.where(is_invalid_utf8("value")).select(*RECORD_KEY, F.length("value").alias("n_bytes"))
    return bad.dropDuplicates(RECORD_KEY)


def hot_keys(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most records: ``key, records, rank``.

    Null keys are left out; keys compare as bytes (case and trailing spaces matter) and
    ties go to the smaller key in unsigned byte order. The top ``n`` is taken per task
    before the final merge.
    """
    # Copies of a record are identical, so a plain distinct removes them with a hash aggregate.
    keyed = log.where(F.col("key").isNotNull()).select("key", *RECORD_KEY).distinct()
    counts = keyed.groupBy("key").agg(F.count("*").alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return top.select("key", "records", F.row_number().over(w).alias("rank"))


def key_history(log: DataFrame, key: bytes | str) -> DataFrame:
    """Every record of one key (compared exactly as bytes), in time order."""
    k = key.encode("utf-8") if isinstance(key, str) else key
    rows = log.where(F.col("key") == F.lit(k)).select(*RECORD_KEY, "timestamp", "value")
    return rows.dropDuplicates(RECORD_KEY).orderBy("timestamp", *RECORD_KEY)


def topics_vs_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Topics present only in the log (``log_only``) or only in the catalogue (``catalog_only``)."""
    in_log = log.select("topic").distinct().withColumn("_l", F.lit(True))
    in_cat = catalog.select("topic").distinct().withColumn("_c", F.lit(True))
    both = in_log.join(in_cat, on="topic", how="full_outer")
    return both.where(F.col("_l").isNull() | F.col("_c").isNull()).select(
        "topic", F.when(F.col("_c").isNull(), "log_only").otherwise("catalog_only").alias("side")
    )



# Cutoffs of up to this many catalogue topics are broadcast to the records; more are joined by a shuffle.
MAX_BROADCAST_TOPICS = 100_000


def _deletes(policy: Column) -> Column:
    """True when a ``cleanup.policy`` value (comma list) includes ``delete``."""
    return F.array_contains(F.transform(F.split(F.coalesce(policy, F.lit("")), ","), lambda x: F.trim(x)), "delete")


def retention_audit(log: DataFrame, catalog: DataFrame, as_of_micros: int) -> DataFrame:
    """Per catalogue topic, how the archive compares with the topic's time retention.

    ``retention_cutoff`` is ``as_of`` minus ``retention_ms`` for topics whose cleanup
    policy deletes by time (null otherwise). ``past_retention`` counts archived records
    older than it: the broker has dropped them, so the archive holds the only copy.
    ``short_of_retention`` is true when the topic predates the cutoff but the archive's
    oldest record is newer than it, i.e. the broker may still hold older records the
    archive lacks. Records with timestampType -1 carry no time and count only in
    ``records``; repeated copies of a record count once.

    Output: ``topic, cleanup_policy, retention_ms, records, oldest_timestamp,
    retention_cutoff, past_retention, short_of_retention``.
    """
    cutoff = F.when(
        _deletes(F.col("cleanup_policy")) & F.col("retention_ms").isNotNull(),
        F.timestamp_micros(F.lit(as_of_micros) - F.col("retention_ms") * 1000),
    )
    cat = catalog.select("topic", "cleanup_policy", F.col("retention_ms").cast("bigint"), "created_at").withColumn(
        "retention_cutoff", cutoff
    )
    # One row per record with its usable time; the first aggregate is keyed by offset, so
    # a topic or partition holding a third of the log is still spread over every task.
    timed = F.when(F.col("timestampType") != -1, F.col("timestamp"))
    per_record = log.select(*RECORD_KEY, timed.alias("_ts")).groupBy(*RECORD_KEY).agg(F.min("_ts").alias("_ts"))
    cutoffs = cat.where(F.col("retention_cutoff").isNotNull()).select("topic", F.col("retention_cutoff").alias("_cut"))
    if cutoffs.limit(MAX_BROADCAST_TOPICS + 1).count() <= MAX_BROADCAST_TOPICS:
        cutoffs = F.broadcast(cutoffs)
    flagged = per_record.join(cutoffs, on="topic", how="left")
    per_topic = flagged.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.min("_ts").alias("oldest_timestamp"),
        F.count(F.when(F.col("_ts") < F.col("_cut"), True)).alias("_past"),
    )
    out = cat.join(per_topic, on="topic", how="left")
    return out.select(
        "topic",
        "cleanup_policy",
        "retention_ms",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "oldest_timestamp",
        "retention_cutoff",
        F.when(F.col("retention_cutoff").isNotNull(), F.coalesce(F.col("_past"), F.lit(0))).cast("bigint").alias(
            "past_retention"
        ),
        (
            (F.col("created_at") < F.col("retention_cutoff")) & (F.col("oldest_timestamp") > F.col("retention_cutoff"))
        ).alias("short_of_retention"),
    )
