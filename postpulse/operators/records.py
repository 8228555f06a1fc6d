"""Raw queue records: notices, the language gate, typed post fields and event time.

Every record is parsed once into a VARIANT; all later columns read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import json_fields as J
from postpulse.functions.text import is_blank
from postpulse.functions.time import epoch_millis, event_time

RECORD_KEY = ["topic", "record_partition", "record_offset"]

ACCEPTED, WRONG_LANGUAGE, MALFORMED = "accepted", "wrong_language", "malformed"

# Post fields, in the order parse_posts returns them.
POST_FIELDS = ["post_id", "user_id", "screen_name", "user_name", "lang", "created_at", "text", "lon", "lat"]


def inspect_records(feed: DataFrame, only: tuple[str, ...] | None = None) -> DataFrame:
    """Feed records with the parsed document and every typed field.

    Adds ``is_object`` (value parses as a JSON object), ``is_notice``,
    ``verdict`` (as the ingest gate logs it) and the post fields. Fields of a
    record that is not an object are NULL. With ``only``, no other derived
    columns than these and the two flags are made, as reading fields takes much of the time.

    The document is parsed once per record. The derived fields come out of a
    one-row ``inline`` generator: filters on them then stay above it instead
    of being pushed down to the scan with the parse copied into every
    condition (Spark does not share common subexpressions inside a filter).
    """
    parsed = feed.withColumn("doc", J.parse_document(F.col("value")))
    is_object = F.coalesce(F.col("doc").isNotNull() & J.is_object_text(F.col("value")), F.lit(False))
    coords = J.coordinate_pair("doc")
    lang = J.string_field("doc", "$.lang")
    text = J.string_field("doc", "$.text")
    fields = [
        is_object.alias("is_object"),
        J.is_notice("doc", is_object).alias("is_notice"),
        J.integer_field("doc", "$.id").alias("post_id"),
        J.integer_field("doc", "$.user.id").alias("user_id"),
        J.string_field("doc", "$.user.screen_name").alias("screen_name"),
        J.string_field("doc", "$.user.name").alias("user_name"),
        lang.alias("lang"),
        J.string_field("doc", "$.created_at").alias("created_at"),
        text.alias("text"),
        coords.getField("lon").alias("lon"),
        coords.getField("lat").alias("lat"),
        F.expr("schema_of_variant(variant_get(doc, '$.lang'))").alias("lang_kind"),
        verdict(is_object, lang, text).alias("verdict"),
    ]
    if only is not None:
        names = ["is_object", "is_notice", *POST_FIELDS, "lang_kind", "verdict"]
        fields = [field for name, field in zip(names, fields) if name in ("is_object", "is_notice", *only)]
    return parsed.select(*feed.columns, F.inline(F.array(F.struct(*fields))))


def verdict(is_object: Column, lang: Column, text: Column) -> Column:
    """accepted / wrong_language when lang and text are both strings, else malformed."""
    both = is_object & lang.isNotNull() & text.isNotNull()
    return (F.when(both & (lang == F.lit("en")), F.lit(ACCEPTED))
            .when(both, F.lit(WRONG_LANGUAGE))
            .otherwise(F.lit(MALFORMED)))


def non_notice(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("is_notice"))


def record_verdicts(records: DataFrame) -> DataFrame:
    """One row per non-notice record with its gate verdict."""
    return non_notice(records).select(*RECORD_KEY, "verdict")


def english_gate(records: DataFrame) -> DataFrame:
    """Records the gate passes: all non-notices except clearly other-language ones.

    The gate fails open: NULL values, broken JSON and records without a
    string lang or text pass; rejected records are dropped, not replaced.
    """
    return (non_notice(records)
            .filter(F.col("verdict") != F.lit(WRONG_LANGUAGE))
            .select(*RECORD_KEY, "arrival_time", "value"))


def parse_posts(records: DataFrame) -> DataFrame:
    """Typed post fields of every record that is a JSON object and not a notice."""
    return (records.filter(F.col("is_object") & ~F.col("is_notice"))
            .select(*RECORD_KEY, *POST_FIELDS))


def with_event_time(posts: DataFrame) -> DataFrame:
    """Adds ``event_time`` (UTC, from created_at) and ``event_ms``."""
    et = event_time(F.col("created_at"))
    return posts.withColumn("event_time", et).withColumn("event_ms", epoch_millis(F.col("event_time")))


def passes_language_gate(lang: Column) -> Column:
    """For parsed posts: lang exactly 'en', or no string lang at all (fails open)."""
    return lang.isNull() | (lang == F.lit("en"))


def quarantine_reason(records: DataFrame) -> DataFrame:
    """Gate-passing records with the first reason they cannot be analysed, else NULL."""
    gated = non_notice(records).filter(F.col("verdict") != F.lit(WRONG_LANGUAGE))
    et = event_time(F.col("created_at"))
    reason = (F.when(~F.col("is_object"), F.lit("unparsed"))
              .when(F.col("text").isNull(), F.lit("no_text"))
              .when(is_blank(F.col("text")), F.lit("blank_text"))
              .when(et.isNull(), F.lit("no_event_time")))
    return gated.withColumn("reason", reason)


def text_quarantine(records: DataFrame) -> DataFrame:
    """Records that pass the gate but cannot be analysed, with the reason."""
    return (quarantine_reason(records).filter(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "reason"))


def require_analysable(records: DataFrame) -> DataFrame:
    """Gate-passing records; the job fails on the first one that cannot be analysed.

    The strict alternative to quarantine. The error names the record's key and
    reason. It is raised by a filter, so it comes whichever columns are used.
    """
    r = quarantine_reason(records)
    message = F.concat_ws(" ", F.lit("unanalysable record"), F.col("topic"),
                          F.col("record_partition").cast("string"),
                          F.col("record_offset").cast("string"), F.col("reason"))
    return r.filter(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))
