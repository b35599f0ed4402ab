"""Filter pages by url: rules for hosts and paths first, then a list of unwanted urls.

The list may be long, so a blocked Bloom filter stands before it: each listed url sets eight
bits of one 256-bit block. The filter grows with the list up to ``MAX_BLOCKS`` (about 50 MB) and is broadcast. Only urls whose
bits are all set go on to an exact hash join with the list, which removes false hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 16
WORDS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One form for the variants of an address: no scheme, query, fragment, ``www.``, ``.html`` or final slash. Null without a host."""
    short = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"(\.html?|/+)$", ""))
    return F.when(host != "", short)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits; a rule's host covers its subdomains. For up to some hundred rules."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _bits(url: Column) -> list[Column]:
    """Per word of a block, the two bits that a url sets."""
    marks = F.xxhash64(url, F.lit(1))
    one = F.lit(1).cast("long")

    def bit(k: int) -> Column:
        field = F.shiftright(marks, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", one, field)

    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(WORDS)]


def bloom_filter(urls: DataFrame, url_col: str, blocks: int) -> DataFrame:
    """The blocks that hold a bit: ``block`` and its words ``w0`` to ``w3``. At most ``blocks`` rows."""
    bits = [b.alias(f"w{k}") for k, b in enumerate(_bits(F.col(url_col)))]
    return urls.select(F.pmod(F.xxhash64(url_col), F.lit(blocks)).alias("block"), *bits).groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)))


def with_possible(rows: DataFrame, key_col: str, members: DataFrame, member_col: str) -> DataFrame:
    """Adds ``possible`` to every row: false where its key is surely not among ``members``, whose keys are distinct and of the same type."""
    blocks = max(1, min(MAX_BLOCKS, members.count() // KEYS_PER_BLOCK))
    found = rows.withColumn("at", F.pmod(F.xxhash64(key_col), F.lit(blocks)))
    found = found.join(F.broadcast(bloom_filter(members, member_col, blocks)), F.col("at") == F.col("block"), "left")
    whole = reduce(Column.__and__, [F.col(f"w{k}").bitwiseAND(b) == b for k, b in enumerate(_bits(F.col(key_col)))])
    return found.select(*rows.columns, F.coalesce(whole & F.col(key_col).isNotNull(), F.lit(False)).alias("possible"))


def filter_urls(pages: DataFrame, listed: DataFrame, *, rules: dict[str, str], url_col: str = "url", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Judge every row of ``pages``: ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) beside the ``keep`` columns.

    ``listed`` has one column ``listed`` of canonical urls; nulls and repeats do not matter. A row
    with a fitting rule takes its verdict; any other is blocked if its canonical url is listed.
    """
    listed = listed.select("listed").where("listed is not null").distinct()
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(*keep, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("canonical", F.when(F.col("rule").isNull(), canonical_url(F.col("host"), F.col("path"))))

    found = with_possible(judged, "canonical", listed, "listed")

    by_rule = reduce(lambda rest, r: rest.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    settled = found.where(~F.col("possible")).select(*keep, "host", "path", "rule", F.coalesce(by_rule, F.lit("allow")).alias("verdict"))
    hits = found.where("possible").join(listed.hint("shuffle_hash"), F.col("canonical") == F.col("listed"), "left")
    hits = hits.select(*keep, "host", "path", "rule", F.when(F.col("listed").isNull(), "allow").otherwise("block").alias("verdict"))
    return settled.unionByName(hits)
