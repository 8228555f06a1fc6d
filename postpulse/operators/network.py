"""Who uses a hashtag, and who is listened to: reach and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.entities import HASHTAG, MENTION, entity_labels

# Share of a user's score that is passed on along links.
DAMPING = 0.85
# Largest relative change of any score at which the iteration ends. The rest of
# the series is then at most 0.85 / 0.15 times as large, well below one percent.
TOLERANCE = 0.001


def hashtag_reach(scored: DataFrame) -> DataFrame:
    """Per hashtag, spellings merged: uses, spellings, authors and the busiest author's share.

    Uses are counted per (tag, label, author) before any shuffle. Each count then
    goes to its label and to its author at once, so the posts are read once and a
    tag that everybody uses arrives in one task as counts, not as posts.
    """
    tag = F.lower(F.regexp_extract("label", r"^#([\p{L}\p{M}\p{Nd}_]+)", 0))
    uses = (scored.select("user_id", F.explode(entity_labels(F.col("text"), HASHTAG)).alias("label"))
            .withColumn("tag", tag).filter(F.col("tag") != "")
            .groupBy("tag", "label", "user_id").agg(F.count(F.lit(1)).alias("n")))
    no_user, no_label = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    both = F.array(F.struct(F.col("label").alias("spelling"), no_user.alias("author")),
                   F.struct(no_label.alias("spelling"), F.col("user_id").alias("author")))
    counts = (uses.select("tag", "n", F.inline(both))
              .groupBy("tag", "spelling", "author").agg(F.sum("n").alias("n")))
    by_author = F.col("author").isNotNull()
    # Bitwise not turns the order of ids round without overflow: the lowest wins a tie.
    busiest = F.max(F.when(by_author, F.struct("n", F.bitwise_not("author").alias("turned"))))
    per_tag = counts.groupBy("tag").agg(
        F.sum(F.when(F.col("spelling").isNotNull(), F.col("n"))).cast("bigint").alias("uses"),
        F.count("spelling").cast("bigint").alias("spellings"),
        F.count("author").cast("bigint").alias("authors"), busiest.alias("busiest"))
    return per_tag.select("tag", "uses", "spellings", "authors",
                          F.bitwise_not(F.col("busiest.turned")).alias("top_author"),
                          F.coalesce(F.col("busiest.n") / F.col("uses"), F.lit(0.0)).alias("top_author_share"))


def mention_links(scored: DataFrame) -> DataFrame:
    """Distinct (author, mentioned) pairs of lower-case names, without links to oneself."""
    name = F.lower(F.regexp_extract("label", "^@([A-Za-z0-9_]+)", 1))
    return (scored.filter(F.col("screen_name") != "")
            .select(F.lower("screen_name").alias("author"),
                    F.explode(entity_labels(F.col("text"), MENTION)).alias("label"))
            .select("author", name.alias("mentioned"))
            .filter((F.col("mentioned") != "") & (F.col("mentioned") != F.col("author")))
            .distinct())


def influence(links: DataFrame, tolerance: float = TOLERANCE, steps: int = 5) -> DataFrame:
    """Users scored by who mentions them (PageRank), scores summing to 1.

    Users who mention nobody spread their score over everyone. That, like the
    base score, adds the same amount to each user, so it is enough to solve
    ``y = 1 + 0.85 * (shares of y that arrive over links)`` and to scale y to sum 1.
    After every few steps the scores are checkpointed to the shared folder and compared.
    """
    links = links.checkpoint()
    out = links.groupBy("author").agg(F.count(F.lit(1)).alias("n_out"))
    shares = links.join(out, "author").select("author", "mentioned", (F.lit(DAMPING) / F.col("n_out")).alias("share"))
    shares = shares.checkpoint()
    users = (links.select(F.explode(F.array(F.struct(F.col("author").alias("user"), F.lit(0).alias("by")),
                                            F.struct(F.col("mentioned").alias("user"), F.lit(1).alias("by")))).alias("u"))
             .groupBy("u.user").agg(F.sum("u.by").cast("bigint").alias("mentioned_by")))
    scores = users.select("user", "mentioned_by", F.lit(1.0).alias("y"), F.lit(0.0).alias("before")).checkpoint()
    while True:
        for _ in range(steps):
            arriving = (shares.join(scores.select(F.col("user").alias("author"), "y"), "author")
                        .groupBy(F.col("mentioned").alias("user")).agg(F.sum(F.col("share") * F.col("y")).alias("arrived")))
            scores = scores.join(arriving, "user", "left").select(
                "user", "mentioned_by", (F.lit(1.0) + F.coalesce("arrived", F.lit(0.0))).alias("y"),
                F.col("y").alias("before"))
        scores = scores.checkpoint()
        state = scores.agg(F.sum("y").alias("total"), F.max(F.abs(F.col("y") - F.col("before")) / F.col("y")).alias("change")).first()
        if (state["change"] or 0.0) <= tolerance:
            return scores.select("user", (F.col("y") / F.lit(state["total"] or 1.0)).alias("score"), "mentioned_by")
