"""Small builders for the DuckDB statements that state what some jobs return.

DuckDB has no byte search on BLOB, so containment is an aligned match on the hex text.
"""

from __future__ import annotations


def bytes_contains(col: str, text: str) -> str:
    """DuckDB predicate: the bytes of ``col`` contain the UTF-8 bytes of ``text``."""
    return f"coalesce(regexp_matches(hex({col}), '^(..)*?{text.encode('utf-8').hex().upper()}'), false)"


def utc(ts: str) -> str:
    """DuckDB instant literal for a UTC wall-clock time ``YYYY-MM-DD HH:MM:SS``."""
    return f"TIMESTAMPTZ '{ts}+00'"


def offsets_values(name: str, entries: list[tuple[str, int, int]]) -> str:
    """A DuckDB CTE ``name(topic, "partition", o)`` holding explicit offsets."""
    rows = ", ".join(f"('{t}', {p}, {o}::BIGINT)" for t, p, o in entries)
    return f'{name}(topic, "partition", o) AS (VALUES {rows})'


def resolved(name: str) -> str:
    """DuckDB expression: an explicit offset with -2 and -1 replaced by begin and end."""
    return f"CASE {name}.o WHEN -2 THEN b_begin WHEN -1 THEN b_end ELSE {name}.o END"


def slice_sql(
    where: str,
    from_expr: str,
    until_expr: str,
    start: str | None = None,
    end: str | None = None,
    ctes: tuple[str, ...] = (),
    joins: str = "",
    select: str = 'sel.topic, sel."partition", sel."offset"',
) -> str:
    """DuckDB statement of a slice: records of ``where`` with from <= offset < until per partition.

    Available names: ``b_begin``, ``b_end`` (smallest offset, largest + 1), ``f_s`` and
    ``f_e`` (first offset at or after the start and end times, UTC wall-clock text).
    """
    f_s = f'min(CASE WHEN "timestamp" >= {utc(start)} THEN "offset" END)' if start else "NULL::BIGINT"
    f_e = f'min(CASE WHEN "timestamp" >= {utc(end)} THEN "offset" END)' if end else "NULL::BIGINT"
    extra = "".join(f",\n{c}" for c in ctes)
    return f"""
WITH sel AS (
  SELECT * FROM records WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
b AS (
  SELECT topic, "partition", min("offset") AS b_begin, max("offset") + 1 AS b_end, {f_s} AS f_s, {f_e} AS f_e
  FROM sel GROUP BY topic, "partition"
){extra}
SELECT DISTINCT {select}
FROM sel JOIN b USING (topic, "partition") {joins}
WHERE sel."offset" >= {from_expr} AND sel."offset" < {until_expr}
"""
