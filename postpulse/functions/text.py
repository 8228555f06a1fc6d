"""Text helpers: sentences, words, space tokens, JSON string rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentences(text: Column) -> Column:
    """Ordered sentences of a text.

    A '.', '!' or '?' followed by spaces, tabs or carriage returns ends a
    sentence (the mark stays, the white space goes); a newline always does.
    Pieces are trimmed of spaces, tabs and carriage returns; empty ones go.
    """
    marked = F.regexp_replace(text, r"([.!?])[ \t\r]+", "$1\n")
    pieces = F.split(marked, "\n")
    trimmed = F.transform(pieces, lambda s: F.btrim(s, F.lit(" \t\r")))
    return F.filter(trimmed, lambda s: s != F.lit(""))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units: characters beyond U+FFFF count two."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def words(sentence: Column) -> Column:
    """Lower-cased runs of a-z and apostrophe; everything else separates."""
    return F.regexp_extract_all(F.lower(sentence), F.lit("[a-z']+"), 0)


def space_tokens(text: Column) -> Column:
    """Tokens split on U+0020 only, empty tokens dropped; other white space stays inside."""
    return F.filter(F.split(text, " "), lambda t: t != F.lit(""))


def is_blank(text: Column) -> Column:
    """Empty, or only spaces, tabs, newlines and carriage returns."""
    return F.regexp_like(text, F.lit(r"^[ \t\n\r]*\z"))


def json_string_literal(s: Column) -> Column:
    """``s`` written as a JSON string literal, as a JSON renderer prints it.

    Quote and backslash are escaped; backspace, form feed, newline, carriage
    return and tab use their short escapes; other control characters below
    U+0020 become ``\\u00XX``; everything else is kept as is.
    """
    out = F.regexp_replace(s, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', '\\\\"')
    for ch, esc in (("\b", "b"), ("\f", "f"), ("\n", "n"), ("\r", "r"), ("\t", "t")):
        out = F.replace(out, F.lit(ch), F.lit("\\" + esc))
    controls = [c for c in range(0x20) if chr(c) not in "\b\f\n\r\t"]
    for c in controls:
        out = F.replace(out, F.lit(chr(c)), F.lit("\\u%04x" % c))
    return F.concat(F.lit('"'), out, F.lit('"'))
