"""A learned sentiment classifier, trained on human labels with Spark MLlib.

Features are word unigrams and bigrams weighted by IDF, plus the lexicon class
of the post's main sentence. Only terms of at least two training rows have a place in
them: in a hashed vector most places stay empty, and Spark then keeps the coefficients
in a sparse matrix that it goes through whole for every post. A multinomial logistic
regression learns the three-way sentiment of the labels (classes 0-1, 2 and
3-4 folded together); its answer is reported as class 0, 2 or 4. Disagreeing labels of one post are
all used as training rows, so the model learns the raters' mix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, IDF, NGram, OneHotEncoder, RegexTokenizer, SQLTransformer,
                                VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.scoring import sentiment_label
from postpulse.operators.records import RECORD_KEY
from postpulse.operators.sentiment import main_sentiment

MOST_TERMS = 1 << 17  # the most frequent ones
# Training rows per partition: each optimizer pass is one Spark job, so tiny
# partitions would cost more in scheduling than in arithmetic.
ROWS_PER_PARTITION = 50_000


def holdout(post_id) -> F.Column:
    """Posts kept out of fitting to measure the model."""
    return F.pmod(post_id, F.lit(5)) == 0


def training_rows(labels: DataFrame, posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct human labels with the post's text and lexicon class, for every labelled post with text.

    Labelled posts are picked before anything is scored or shuffled.
    """
    lab = labels.filter(F.col("label").isNotNull()).distinct()
    texts = (main_sentiment(posts.join(lab.select("post_id").distinct(), "post_id", "left_semi"), entries)
             .groupBy("post_id").agg(F.min(F.struct("text", "class")).alias("p"))
             .select("post_id", F.col("p.text").alias("text"), F.col("p.class").alias("lex_class")))
    target = F.when(F.col("label") <= 1, 0.0).when(F.col("label") == 2, 1.0).otherwise(2.0)
    return lab.join(texts, "post_id").select("post_id", "text", "lex_class", target.alias("label"))


def build_pipeline(min_rows: int = 2) -> Pipeline:
    """The stages; terms need ``min_rows`` training rows.

    Every text also gets an empty term. Its IDF is 0, so it has no influence, but
    training texts that share no words still have a vocabulary.
    """
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z'#@]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    terms = SQLTransformer(statement="SELECT *, concat(words, bigrams, array('')) AS terms FROM __THIS__")
    counts = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=MOST_TERMS, minDF=min_rows)
    idf = IDF(inputCol="counts", outputCol="idf")
    lex = OneHotEncoder(inputCols=["lex_class"], outputCols=["lex_vec"], dropLast=False,
                        handleInvalid="keep")
    features = VectorAssembler(inputCols=["idf", "lex_vec"], outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=30, regParam=0.02, elasticNetParam=0.0)
    return Pipeline(stages=[tok, bigrams, terms, counts, idf, lex, features, lr])


def fit(rows: DataFrame) -> PipelineModel:
    """Fit on the rows outside the hold-out.

    Every pipeline stage and optimizer pass reads the rows again, so pass rows that
    are stored or checkpointed; otherwise each read parses and scores the feed.
    """
    train = rows.filter(~holdout(F.col("post_id")))
    rows_left = train.count()
    parts = max(1, -(-rows_left // ROWS_PER_PARTITION))
    return build_pipeline(min(2, max(1, rows_left))).fit(train.coalesce(parts))


def predict(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Scored posts with the model's class 0..4 and its sentiment label."""
    x = scored.withColumn("lex_class", F.col("class").cast("double"))
    out = model.transform(x.drop("class"))
    return (out.withColumn("model_class", (F.col("prediction") * 2).cast("int"))
            .withColumn("model_sentiment", sentiment_label(F.col("model_class"))))


def model_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Per analysed post record, the model's class and sentiment."""
    return predict(model, scored).select(*RECORD_KEY, "post_id", F.col("model_class").alias("class"),
                                         F.col("model_sentiment").alias("sentiment"))


def majority_sentiment(labels: DataFrame) -> DataFrame:
    """Per post, the sentiment of its most frequent label (ties: NEUTRAL)."""
    lab = labels.filter(F.col("label").isNotNull())
    counts = lab.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("post_id").agg(F.max("n").alias("top"))
    tops = counts.join(best, "post_id").filter(F.col("n") == F.col("top"))
    agg = tops.groupBy("post_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    return agg.select("post_id", F.when(F.col("lo") == F.col("hi"), sentiment_label(F.col("lo")))
                      .otherwise(F.lit("NEUTRAL")).alias("reference"))
