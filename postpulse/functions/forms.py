"""Form-encoded dashboard messages (``JSON=<url-encoded JSON>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _named(body_sql: str, name: str) -> str:
    return (f"filter(split({body_sql}, '&'), "
            f"f -> try_url_decode(substring_index(f, '=', 1)) = '{name}')")


def has_form_field(body_sql: str, name: str) -> Column:
    """True when the body has a field whose decoded name is ``name``."""
    return F.expr(f"size({_named(body_sql, name)}) > 0")


def form_field(body_sql: str, name: str) -> Column:
    """Decoded value of the first field called ``name``.

    '+' decodes to a space and %XX sequences to UTF-8 bytes. A field without
    '=' has the empty value; NULL when the field is missing or its value has a
    broken escape.
    """
    return F.expr(
        f"try_element_at(transform({_named(body_sql, name)}, "
        f"f -> CASE WHEN instr(f, '=') > 0 THEN try_url_decode(substring(f, instr(f, '=') + 1)) "
        f"ELSE '' END), 1)")


def encode_form(name: str, value: Column) -> Column:
    """``name=<url-encoded value>``, the body of a form POST."""
    return F.concat(F.lit(name + "="), F.url_encode(value))
