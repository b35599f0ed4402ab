"""Choosing topics and partitions: by name list, by whole-name pattern, or by assignment.

Exactly one selector is given. Each becomes a literal predicate on ``topic`` and
``partition``, which Catalyst pushes into the Parquet scan (and into folder pruning for
archives laid out by topic and partition).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.functions.offsets_json import parse_assign_param


def parse_topic_list(subscribe) -> list[str]:
    """Split a comma list of topics, trimming names and dropping blanks."""
    names = subscribe.split(",") if isinstance(subscribe, str) else list(subscribe)
    out = []
    for name in names:
        n = str(name).strip()
        if n and n not in out:
            out.append(n)
    if not out:
        raise ValueError("the topic list names no topic")
    return out


def anchored(pattern: str) -> str:
    """A regular expression that must match a whole topic name."""
    p = pattern.strip()
    if not p:
        raise ValueError("the topic pattern is empty")
    return f"^(?:{p})$"


def selector_predicate(topics=None, pattern=None, assign=None) -> Column:
    """The row predicate of exactly one selector; raises ``ValueError`` otherwise."""
    given = [name for name, v in (("topics", topics), ("pattern", pattern), ("assign", assign)) if v is not None]
    if len(given) != 1:
        raise ValueError(f"give exactly one of topics, pattern or assign (got {given or 'none'})")
    if topics is not None:
        return F.col("topic").isin(parse_topic_list(topics))
    if pattern is not None:
        return F.col("topic").rlike(anchored(pattern))
    pairs = parse_assign_param(assign)
    if not pairs:
        return F.lit(False)
    by_topic: dict[str, list[int]] = {}
    for t, p in pairs:
        by_topic.setdefault(t, [])
        if p not in by_topic[t]:
            by_topic[t].append(p)
    terms = [(F.col("topic") == t) & F.col("partition").isin(ps) for t, ps in by_topic.items()]
    return reduce(lambda a, b: a | b, terms)


def select_partitions(log: DataFrame, topics=None, pattern=None, assign=None) -> DataFrame:
    """Keep the records of the selected topics or topic-partitions.

    ``topics``: comma list or list of names, matched exactly (case matters).
    ``pattern``: regular expression that must match the whole topic name.
    ``assign``: ``{"topic": [partitions]}`` as a dict or JSON text.
    """
    return log.where(selector_predicate(topics=topics, pattern=pattern, assign=assign))
