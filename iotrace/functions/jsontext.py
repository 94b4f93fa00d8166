"""Strict JSON handling of sidecar text.

``try_parse_json`` follows the JSON standard: single-quoted strings, trailing
commas, comments, NaN literals and truncated text fail to parse. It does stop
after the first complete value, so the text must also parse as the only element
of an array and as the value of a member: text after the object breaks the first,
and a second value after a comma the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space (space, tab, line feed, carriage return) around one object.
_ONE_OBJECT = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"


def parsed_object(body: str | Column) -> Column:
    """Variant of the body when it is exactly one valid JSON object, else null."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(b)
    alone = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), b, F.lit("}"))).isNotNull())
    return F.when(b.rlike(_ONE_OBJECT) & alone & F.schema_of_variant(v).startswith("OBJECT"), v)


def string_member(obj: Column, key: str) -> Column:
    """Top-level member ``key`` of a variant object when it is a JSON string, else null."""
    path = '$["' + key.replace("\\", "\\\\").replace('"', '\\"') + '"]'
    member = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(member) == F.lit("STRING"), F.variant_get(obj, path, "string"))
