"""Payload predicates and decoders that stay inside Spark's generated code.

Payloads are bytes. Matching is on bytes: a case-sensitive ``LIKE`` over the payload cast
to text, which Catalyst turns into a byte search for ``%text%`` patterns. Nothing here
validates or rewrites the bytes unless asked to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text, unchanged; invalid sequences are not repaired."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def like_bytes(col: str | Column, pattern: str) -> Column:
    """Case-sensitive ``LIKE`` on a binary column; null never matches."""
    return F.coalesce(as_text(col).like(pattern), F.lit(False))


def contains_bytes(col: str | Column, text: str) -> Column:
    """Whether the bytes contain the UTF-8 bytes of ``text``; null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.contains(F.lit(text.encode("utf-8"))), F.lit(False))


def is_invalid_utf8(col: str | Column) -> Column:
    """True for a non-null payload whose bytes are not well-formed UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.is_valid_utf8(c.cast("string"))
