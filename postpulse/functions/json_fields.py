"""Typed access to raw JSON post documents.

A document is parsed once into a VARIANT; fields are read from it by path with
a type check, so a JSON number where a string belongs reads as NULL rather
than being coerced (``"lang": 5`` is not the language ``"5"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level keys that mark a provider notice instead of a post.
NOTICE_KEYS = ("delete", "limit", "scrub_geo", "warning")

_INTEGER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def parse_document(value: Column) -> Column:
    """VARIANT of a JSON text; NULL for NULL or invalid JSON."""
    return F.try_parse_json(value)


def is_object_text(value: Column) -> Column:
    """True when a text that parses as JSON is an object (first token ``{``)."""
    return F.regexp_like(value, F.lit(r"^[ \t\r\n]*\{"))


def _kind(doc: str, path: str) -> str:
    return f"schema_of_variant(variant_get({doc}, '{path}'))"


def string_field(doc: str, path: str) -> Column:
    """The JSON string at ``path``; NULL when missing, null or not a string."""
    return F.expr(f"CASE WHEN {_kind(doc, path)} = 'STRING' "
                  f"THEN variant_get({doc}, '{path}', 'string') END")


def integer_field(doc: str, path: str) -> Column:
    """The JSON integer at ``path`` as BIGINT; NULL for any other JSON type."""
    return F.expr(f"CASE WHEN {_kind(doc, path)} IN {_INTEGER_KINDS} "
                  f"THEN variant_get({doc}, '{path}', 'bigint') END")


def has_key(doc: str, key: str) -> Column:
    """True when the object has the top-level key, whatever its value."""
    return F.expr(f"variant_get({doc}, '$.{key}') IS NOT NULL")


def is_notice(doc: str, is_object: Column) -> Column:
    """True for a JSON object with a top-level notice key."""
    cond = is_object
    any_key = has_key(doc, NOTICE_KEYS[0])
    for key in NOTICE_KEYS[1:]:
        any_key = any_key | has_key(doc, key)
    return F.coalesce(cond & any_key, F.lit(False))


def coordinate_pair(doc: str, path: str = "$.coordinates.coordinates") -> Column:
    """``struct(lon, lat)`` when ``path`` holds an array of exactly two numbers."""
    pair = f"try_variant_get({doc}, '{path}', 'array<variant>')"
    number = ("(schema_of_variant({e}) IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') "
              "OR schema_of_variant({e}) LIKE 'DECIMAL%')")
    ok = (f"size({pair}) = 2 AND {number.format(e=pair + '[0]')} "
          f"AND {number.format(e=pair + '[1]')}")
    return F.expr(f"CASE WHEN {ok} THEN named_struct("
                  f"'lon', variant_get({pair}[0], '$', 'double'), "
                  f"'lat', variant_get({pair}[1], '$', 'double')) END")
