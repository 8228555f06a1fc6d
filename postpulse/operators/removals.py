"""The provider's removal notices applied to stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import json_fields as J


def removal_notices(feed: DataFrame) -> DataFrame:
    """Notices that remove something: a deleted post, or a user's locations up to a post id."""
    docs = feed.filter(F.col("value").isNotNull()).select(
        J.parse_document(F.col("value")).alias("doc"), J.is_object_text(F.col("value")).alias("is_object"))
    user = J.integer_field("doc", "$.scrub_geo.user_id")
    up_to = J.integer_field("doc", "$.scrub_geo.up_to_status_id")
    fields = F.struct(J.is_notice("doc", F.col("is_object")).alias("is_notice"),
                      J.integer_field("doc", "$.delete.status.id").alias("deleted_post"),
                      F.when(up_to.isNotNull(), user).alias("withdrawn_user"), up_to.alias("up_to_post"))
    return (docs.select(F.inline(F.array(fields)))
            .filter(F.col("is_notice") & (F.col("deleted_post").isNotNull() | F.col("withdrawn_user").isNotNull()))
            .select("deleted_post", "withdrawn_user", "up_to_post").distinct())


def removed_or_withdrawn(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """The posts that ``apply_removals`` would drop or change."""
    deleted = notices.select(F.col("deleted_post").alias("post_id")).filter("post_id is not null").distinct()
    up_to = notices.filter("withdrawn_user is not null").groupBy(F.col("withdrawn_user").alias("user_id")).agg(F.max("up_to_post").alias("_up_to"))
    located = posts.filter("lon is not null or lat is not null").join(up_to, "user_id").filter("post_id <= _up_to")
    return posts.join(deleted, "post_id", "left_semi").unionByName(located.select(*posts.columns))


def apply_removals(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Posts without the deleted ones; withdrawn locations are NULL. Posts without ids stay."""
    deleted = notices.filter(F.col("deleted_post").isNotNull()).select(F.col("deleted_post").alias("post_id")).distinct()
    withdrawn = (notices.filter(F.col("withdrawn_user").isNotNull())
                 .groupBy(F.col("withdrawn_user").alias("user_id")).agg(F.max("up_to_post").alias("_up_to")))
    hidden = F.coalesce(F.col("post_id") <= F.col("_up_to"), F.lit(False))
    return (posts.join(deleted, "post_id", "left_anti").join(withdrawn, "user_id", "left")
            .select(*[F.when(~hidden, F.col(c)).alias(c) if c in ("lon", "lat") else F.col(c) for c in posts.columns]))
