"""Offsets and assignments as JSON, the form a consumer saves and a read starts from.

Two shapes:

* assignments ``{"topicA": [0, 1]}``: topic to partition list;
* offsets ``{"topicA": {"0": 23, "1": -1}}``: topic to partition-number string to offset,
  where -2 means the earliest offset and -1 one past the latest.

Parameters given to a call are parsed on the driver (they are a handful of entries).
Offsets stored in a table column are parsed row-wise with ``from_json``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.strict_json import parse_object
from logslice.schema import OFFSETS_SCHEMA

OFFSETS_MAP_TYPE = "map<string,map<string,bigint>>"
_PARTITION_KEY = r"^[0-9]+$"


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def parse_offsets_param(value) -> list[tuple[str, int, int]]:
    """``(topic, partition, offset)`` entries of an offsets map given as a dict or JSON text."""
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except json.JSONDecodeError as exc:
            raise ValueError(f"offsets are not valid JSON: {exc}") from None
    if not isinstance(value, Mapping):
        raise ValueError("offsets must be a JSON object of topic to partition offsets")
    out = []
    for topic, parts in value.items():
        if not isinstance(parts, Mapping):
            raise ValueError(f"offsets of topic {topic!r} must be an object")
        for part, off in parts.items():
            p = str(part).strip()
            if not p.isdigit() or not _is_int(off):
                raise ValueError(f"bad offset entry {topic!r}/{part!r}: {off!r}")
            out.append((str(topic), int(p), int(off)))
    return out


def parse_assign_param(value) -> list[tuple[str, int]]:
    """``(topic, partition)`` pairs of an assignment given as a dict or JSON text."""
    if isinstance(value, str):
        text = value.strip()
        if not text.startswith("{"):
            raise ValueError("assign must be a JSON object such as {\"topic\":[0,1]}")
        try:
            value = json.loads(text)
        except json.JSONDecodeError as exc:
            raise ValueError(f"assign is not valid JSON: {exc}") from None
    if not isinstance(value, Mapping):
        raise ValueError("assign must be a JSON object of topic to partition list")
    pairs = []
    for topic, parts in value.items():
        if not isinstance(parts, list) or not all(_is_int(p) for p in parts):
            raise ValueError(f"partitions of topic {topic!r} must be a list of integers")
        pairs.extend((str(topic), int(p)) for p in parts)
    return pairs


def offsets_table(spark: SparkSession, value) -> DataFrame:
    """An offsets map (dict, JSON text or DataFrame) as a ``(topic, partition, offset)`` table."""
    if isinstance(value, DataFrame):
        return value.select(
            F.col("topic").cast("string"), F.col("partition").cast("int"), F.col("offset").cast("bigint")
        )
    return spark.createDataFrame(parse_offsets_param(value), OFFSETS_SCHEMA)


def offsets_map(text: str | Column) -> Column:
    """Row-wise parse of offsets JSON text; null unless it is a usable offsets object.

    Usable means a JSON object of topic to an object of partition-number strings to
    integers. Surrounding white space and indentation are fine.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = parse_object(c, OFFSETS_MAP_TYPE)
    inner_ok = F.forall(
        F.map_values(parsed),
        lambda inner: inner.isNotNull()
        & F.forall(F.map_keys(inner), lambda k: k.rlike(_PARTITION_KEY))
        & F.forall(F.map_values(inner), lambda v: v.isNotNull()),
    )
    return F.when(parsed.isNotNull() & inner_ok, parsed)


def explode_offsets(df: DataFrame, map_col: str, keep: list[str]) -> DataFrame:
    """One row per entry of an offsets map column: ``keep`` columns + topic, partition, offset."""
    topics = df.select(*keep, F.explode(map_col).alias("topic", "_parts"))
    return topics.select(
        *keep,
        "topic",
        F.explode("_parts").alias("_partition", "offset"),
    ).select(*keep, "topic", F.col("_partition").try_cast("int").alias("partition"), "offset")


def offsets_json_by(df: DataFrame, group_cols: list[str], offset_col: str = "offset") -> DataFrame:
    """Aggregate ``(topic, partition, offset)`` rows into one offsets JSON text per group.

    Topics are in code-point order and partitions in numeric order; partition numbers are
    JSON strings and offsets JSON integers, with no white space. The aggregation is two-level
    (per topic, then per group), so no list grows beyond one topic's partitions or one
    group's topics.
    """
    per_topic = df.groupBy(*group_cols, "topic").agg(
        F.sort_array(F.collect_list(F.struct(F.col("partition"), F.col(offset_col).alias("o")))).alias("_ps")
    )
    per_topic = per_topic.select(
        *group_cols,
        "topic",
        F.map_from_entries(
            F.transform("_ps", lambda e: F.struct(e["partition"].cast("string").alias("k"), e["o"].alias("v")))
        ).alias("_inner"),
    )
    per_group = per_topic.groupBy(*group_cols).agg(
        F.array_sort(
            F.collect_list(F.struct("topic", "_inner")),
            lambda a, b: F.when(a["topic"] < b["topic"], -1).when(a["topic"] > b["topic"], 1).otherwise(0),
        ).alias("_ts")
    )
    return per_group.select(*group_cols, F.to_json(F.map_from_entries("_ts")).alias("offsets"))
