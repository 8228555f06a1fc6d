"""Jobs with approximate or learned answers, and reproductions of the original quirks."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import approx as AP
from postpulse.operators import model as M
from postpulse.operators import results as RS
from postpulse.operators import tallies as T
from postpulse.operators.entities import quoted_entities
from postpulse.operators.filters import sample_decision
from postpulse.operators.records import RECORD_KEY
from postpulse.operators.sentiment import scored_posts
from postpulse.plans import base
from postpulse.session import run_dir, shared_dir
from postpulse.sources.queue import drop_notices
from postpulse.sources.tables import read_feed, read_table

# Share of posts the sampled dashboard looks at.
SAMPLE_FRACTION = 0.5


def read_landed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw records without NULL lines and provider notices, values unchanged."""
    return drop_notices(read_feed(spark, data_dir)).select(*RECORD_KEY, "value")


def quoted_field_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags and mentions of the original quoted-field mode, quote artifacts kept."""
    return quoted_entities(base.records(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """Approximate top-k hashtags per window from frequency sketches of its panes."""
    entries = T.board_entries(base.scored(spark, data_dir), boards=(T.HASHTAGS,))
    top = AP.approx_top_labels(entries, k)
    return top.select("window_start", "window_end", "rank", "label", "total")


def sampled_sentiment_shares(spark: SparkSession, data_dir: str,
                             fraction: float = SAMPLE_FRACTION, seed: int = 0) -> DataFrame:
    """Estimated window sentiment percentages from a repeatable sample of posts.

    Posts are kept by the sampling rule on their id (a post without an id by
    its record key), so all deliveries share a fate; totals are scaled back.
    """
    sc = base.scored(spark, data_dir)
    key = F.coalesce(F.col("post_id").cast("string"),
                     F.concat_ws("/", *[F.col(c).cast("string") for c in RECORD_KEY]))
    sampled = sc.filter(sample_decision(key, fraction, seed))
    entries = T.board_entries(sampled, boards=(T.TOTALS,))
    totals = T.sliding_tallies(entries)
    shares = RS.sentiment_shares(totals)
    return shares.select("window_start", "window_end",
                         F.round(F.col("total") / F.lit(fraction)).cast("bigint").alias("estimated_total"),
                         "negative_pct", "neutral_pct", "positive_pct")


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return M.training_rows(read_table(spark, data_dir, "labeled_posts"), base.post_texts(spark, data_dir),
                           base.lexicon(spark, data_dir)).checkpoint()


def stored_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """The model stored in ``model_dir``; without one, a model is fitted and stored first."""
    if model_dir is None:
        model_dir = os.path.join(run_dir(spark, "sentiment_model"), "model")
        M.fit(_training_rows(spark, data_dir)).write().save(model_dir)
    return PipelineModel.load(model_dir)


def train_sentiment_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the classifier on labels outside the hold-out and store it.

    Returns one row: where the model is stored, the training rows used and
    the agreement with the majority label on the held-out posts.
    """
    rows = _training_rows(spark, data_dir)
    model = M.fit(rows)
    path = model_dir or os.path.join(run_dir(spark, "sentiment_model"), "model")
    model.write().overwrite().save(path)
    held = _held_out_agreement(model, base.scored(spark, data_dir), read_table(spark, data_dir, "labeled_posts"))
    n_train = rows.filter(~M.holdout(F.col("post_id"))).count()
    return spark.createDataFrame([(path, n_train, *held)],
                                 "model_path string, training_rows bigint, held_out_posts bigint, "
                                 "held_out_agreement double")


def _held_out_agreement(model: PipelineModel, scored: DataFrame, labels: DataFrame):
    ref = M.majority_sentiment(labels.filter(M.holdout(F.col("post_id"))))
    pred = M.predict(model, scored.join(ref.select("post_id"), "post_id", "left_semi"))
    per_post = pred.groupBy("post_id").agg(F.first("model_sentiment").alias("predicted"))
    j = per_post.join(ref, "post_id")
    row = j.agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.when(F.col("predicted") == F.col("reference"), 1.0).otherwise(0.0)).alias("acc")).first()
    return int(row["n"]), float(row["acc"] or 0.0)


def model_sentiment_labels(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every analysed post labelled by the stored classifier (fitted and stored here unless given)."""
    model = stored_model(spark, data_dir, model_dir)
    return M.model_labels(model, scored_posts(base.post_texts(spark, data_dir), base.lexicon(spark, data_dir)))
