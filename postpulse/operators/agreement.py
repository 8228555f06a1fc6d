"""How far raters of the same posts agree, the automatic scorer among them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.scoring import sentiment_label
from postpulse.operators.delivery import first_delivery_order

ANNOTATOR, SCORER = "annotator", "scorer"


def human_ratings(labels: DataFrame) -> DataFrame:
    """Each annotator's last rating of a post (the highest label if given at the same time)."""
    return (labels.filter(F.col("label").between(0, 4))
            .groupBy("post_id", "annotator").agg(F.max(F.struct("labeled_at", "label")).alias("last"))
            .select("post_id", F.lit(ANNOTATOR).alias("kind"), F.col("annotator").alias("rater"),
                    sentiment_label(F.col("last.label")).alias("sentiment")))


def rater_agreement(labels: DataFrame, scored: DataFrame) -> DataFrame:
    """Per annotator, and for the scorer, how often the other annotators of a post agree.

    A post's ratings are counted by sentiment, and each rater is compared with the
    counts; no pairs of raters are formed. Only labelled posts leave the feed.
    """
    human = human_ratings(labels)
    given = human.groupBy("post_id").agg(F.count(F.lit(1)).alias("raters"), *[
        F.count_if(F.col("sentiment") == s).alias(s) for s in ("NEGATIVE", "NEUTRAL", "POSITIVE")])
    machine = (scored.join(given.select("post_id"), "post_id", "left_semi")
               .groupBy("post_id").agg(F.min_by("sentiment", first_delivery_order()).alias("sentiment"))
               .select("post_id", F.lit(SCORER).alias("kind"), F.lit(SCORER).alias("rater"), "sentiment"))
    # A rating of no post keeps the scorer's row when it has rated nothing.
    nothing = labels.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("post_id"), F.lit(SCORER).alias("kind"),
                                                  F.lit(SCORER).alias("rater"), F.lit(None).cast("string").alias("sentiment"))
    same = F.coalesce(*[F.when(F.col("sentiment") == s, F.col(s)) for s in ("NEGATIVE", "NEUTRAL", "POSITIVE")])
    oneself = F.when(F.col("kind") == ANNOTATOR, 1).otherwise(0)
    totals = (human.unionByName(machine).unionByName(nothing).join(given, "post_id", "left")
              .groupBy("kind", "rater").agg(
                  F.count("post_id").cast("bigint").alias("posts"),
                  F.coalesce(F.sum(F.col("raters") - oneself), F.lit(0)).cast("bigint").alias("comparisons"),
                  F.coalesce(F.sum(same - oneself), F.lit(0)).cast("bigint").alias("agreed")))
    return totals.withColumn("agreement", F.when(F.col("comparisons") > 0, F.col("agreed") / F.col("comparisons")))
