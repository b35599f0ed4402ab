"""Time bounds written as text in a date pattern and a time zone.

Patterns are Spark's datetime patterns (``yyyyMMdd``, ``yyyyMMdd HHmmss S``,
``yyyy-MM-dd'T'HH:mm:ss.SSSXXX`` ...). When a pattern has no zone or offset field, the
text is read in the given zone, else in the session zone. Bounds become epoch
microseconds on the driver, so every later filter compares against a literal.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pattern letters that carry a zone or an offset.
_ZONE_LETTERS = "XxZOVz"
_QUOTED = re.compile(r"'[^']*'")


def pattern_has_zone(pattern: str) -> bool:
    """Whether a datetime pattern names its own zone or offset (quoted text excluded)."""
    bare = _QUOTED.sub("", pattern)
    return any(ch in bare for ch in _ZONE_LETTERS)


def _session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def parse_times_micros(spark: SparkSession, texts: list, time_format: str | None = None, tz: str | None = None) -> list:
    """Epoch microseconds of several time bounds (``None`` stays ``None``).

    Each may be a string in ``time_format``, a ``datetime`` (naive means ``tz``), or an
    integer of epoch microseconds. All strings are parsed by Spark in one go, so the
    patterns are Spark's. Raises ``ValueError`` when a string does not parse.
    """
    zone = tz or _session_zone(spark)
    out: list = []
    pending: dict[int, tuple[str, str]] = {}
    for i, text in enumerate(texts):
        if text is None:
            out.append(None)
        elif isinstance(text, bool):
            raise ValueError(f"not a time: {text!r}")
        elif isinstance(text, int):
            out.append(text)
        elif isinstance(text, _dt.datetime):
            if text.tzinfo is None:
                from zoneinfo import ZoneInfo

                text = text.replace(tzinfo=ZoneInfo(zone))
            delta = text - _dt.datetime(1970, 1, 1, tzinfo=_dt.UTC)
            out.append((delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
        else:
            if not time_format:
                raise ValueError("a time bound given as text needs a time format")
            if pattern_has_zone(time_format):
                pending[i] = (text, time_format)
            else:
                pending[i] = (f"{text} {zone}", f"{time_format} VV")
            out.append(None)
    if pending:
        cols = [
            F.unix_micros(F.try_to_timestamp(F.lit(v), F.lit(p))).alias(f"m{i}") for i, (v, p) in pending.items()
        ]
        row = spark.range(1).select(*cols).first()
        for i in pending:
            if row[f"m{i}"] is None:
                raise ValueError(f"time {texts[i]!r} does not match the format {time_format!r}")
            out[i] = int(row[f"m{i}"])
    return out


def parse_time_micros(spark: SparkSession, text, time_format: str | None = None, tz: str | None = None) -> int:
    """Epoch microseconds of one time bound; see :func:`parse_times_micros`."""
    if text is None:
        raise ValueError("no time given")
    return parse_times_micros(spark, [text], time_format, tz)[0]


def time_literal(micros: int) -> Column:
    """A TIMESTAMP literal for epoch microseconds, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros))


# What Spark accepts when it reads times: each letter with its longest run.
_RUNS = {"G": 4, "y": 6, "M": 4, "L": 4, "d": 2, "D": 3, "a": 1, "h": 2, "H": 2, "k": 2, "K": 2, "m": 2, "s": 2, "S": 9, "V": 2, "z": 4, "O": 4, "X": 5, "x": 5, "Z": 5}


def is_time_pattern(pattern: Column) -> Column:
    """Whether Spark can read times by a pattern; an unknown one would fail the whole query."""
    bare = F.regexp_replace(F.regexp_replace(pattern, "'[^']*'", ""), r"\[([^\[\]]*)\]", "$1")
    too_long = "|".join(f"{letter}{{{n + 1}}}" for letter, n in _RUNS.items())
    odd = r"(?<!V)V(?!V)|(?<!O)O{2,3}(?!O)"
    return ~bare.rlike(rf"[A-Za-z&&[^{''.join(_RUNS)}]]|[\[\]{{}}#']|{too_long}|{odd}")


def parse_time_column(text: Column, time_format: Column, tz: Column, default_tz: str) -> Column:
    """Row-wise version of :func:`parse_time_micros`: a TIMESTAMP, or null when it does not parse."""
    zone = F.coalesce(tz, F.lit(default_tz))
    has_zone = F.regexp_replace(time_format, "'[^']*'", "").rlike(f"[{_ZONE_LETTERS}]")
    value = F.when(has_zone, text).otherwise(F.concat(text, F.lit(" "), zone))
    pattern = F.when(has_zone, time_format).otherwise(F.concat(time_format, F.lit(" VV")))
    return F.when(is_time_pattern(time_format), F.try_to_timestamp(value, pattern))
