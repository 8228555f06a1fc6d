"""Space tokens, hashtags and mentions of analysed posts.

A hashtag (mention) is a space-separated token longer than one character
that starts with '#' ('@'), taken exactly as written: case, sigil and
trailing punctuation kept, one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import json_string_literal, space_tokens
from postpulse.operators.records import RECORD_KEY, WRONG_LANGUAGE

HASHTAG, MENTION = "#", "@"


def post_tokens(scored: DataFrame) -> DataFrame:
    """One row per non-empty space token, numbered from 0, with the post's author and mood."""
    return (scored.select(*RECORD_KEY, "screen_name", "event_time", "sentiment",
                          F.posexplode(space_tokens(F.col("text"))).alias("pos", "token"))
            .select(*RECORD_KEY, F.col("pos").cast("int").alias("pos"), "token", "screen_name",
                    "event_time", "sentiment"))


def is_entity(token: Column, sigil: str) -> Column:
    return token.startswith(sigil) & (F.length(token) > 1)


def entity_tokens(text: Column, sigil: str) -> Column:
    """``array<struct<pos, label>>`` of the entity tokens of a text, pos among all tokens."""
    toks = space_tokens(text)
    numbered = F.transform(toks, lambda t, i: F.struct(i.cast("int").alias("pos"), t.alias("label")))
    return F.filter(numbered, lambda x: is_entity(x["label"], sigil))


def entity_labels(text: Column, sigil: str) -> Column:
    """``array<string>`` of entity tokens; filtering before exploding keeps rows few."""
    return F.filter(space_tokens(text), lambda t: is_entity(t, sigil))


def occurrences(scored: DataFrame, sigil: str) -> DataFrame:
    """One row per hashtag or mention occurrence, with the post's event time and sentiment."""
    return (scored.select(*RECORD_KEY, "event_time", "sentiment",
                          F.explode(entity_tokens(F.col("text"), sigil)).alias("e"))
            .select(*RECORD_KEY, F.col("e.pos").alias("pos"), F.col("e.label").alias("label"),
                    "event_time", "sentiment"))


def hashtag_occurrences(scored: DataFrame) -> DataFrame:
    return occurrences(scored, HASHTAG)


def mention_occurrences(scored: DataFrame) -> DataFrame:
    return occurrences(scored, MENTION)


def quoted_entities(records: DataFrame) -> DataFrame:
    """Hashtags and mentions as the original quoted-field mode found them.

    The original read text and author as rendered JSON string literals, so
    splitting the rendered text on spaces misses a tag that opens the post,
    leaves a quote on one that ends it and keeps escapes such as ``\\n``.
    Input: inspected records; gate-passing JSON objects with a string text.
    """
    r = records.filter(F.col("is_object") & ~F.col("is_notice") & (F.col("verdict") != F.lit(WRONG_LANGUAGE))
                       & F.col("text").isNotNull())
    author = F.when(F.col("screen_name").isNotNull(), json_string_literal(F.col("screen_name")))
    toks = r.select(*RECORD_KEY, author.alias("author"),
                    F.explode(F.split(json_string_literal(F.col("text")), " ")).alias("token"))
    kind = (F.when(F.col("token").startswith(HASHTAG), F.lit("hashtag"))
            .when(F.col("token").startswith(MENTION), F.lit("mention")))
    return (toks.filter((F.length("token") > 1) & kind.isNotNull())
            .select(*RECORD_KEY, kind.alias("kind"), "token", "author"))
