"""JSON text read strictly: one whole object, double quotes, nothing before or after it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is a single JSON object; white space around it is fine.

    Spark's parser stops after the first value. Text that follows it breaks the enclosing list or
    the enclosing object, or makes a second list item.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _OPTIONS)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _OPTIONS)["v"]
    return F.coalesce(F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{") & (F.size(listed) == 1) & held.isNotNull(), F.lit(False))


def parse_object(text: Column, schema: str | StructType) -> Column:
    """``from_json`` for text that is a single JSON object, else null."""
    return F.when(is_json_object(text), F.from_json(text, schema, _OPTIONS))


def field_types(text: Column) -> Column:
    """For text that is a single JSON object, its top-level fields as a map to ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; else null."""
    # Each string gets a mark first, which tells it from other values when all are read as text.
    marked = parse_object(F.regexp_replace(text, _STRING, '"~$1'), "map<string, string>")

    def kind(_: Column, value: Column) -> Column:
        first = F.substring(value, 1, 1)
        named = F.when(value.isNull(), "null").when(first == "~", "string").when(first == "{", "object").when(first == "[", "array")
        return named.when(value.isin("true", "false"), "boolean").otherwise("number")

    return F.transform_keys(F.transform_values(marked, kind), lambda name, _: F.substring(name, 2, 2**31 - 1))
