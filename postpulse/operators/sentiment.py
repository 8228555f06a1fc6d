"""Sentences, lexicon scoring and the main sentiment of a post.

A post takes the sentiment of its longest sentence (the first wins a tie).
Only that sentence is scored for a post; ``sentence_sentiments`` scores all.

The lexicon is applied in one of two exact ways. A lexicon of at most
``INLINE_LIMIT`` words (the usual case: a few thousand) is folded into the
plan as a constant map and looked up inside each task, with no shuffle. A
larger one is joined on the word: words are exploded, joined to the lexicon
and summed back per sentence, which shuffles but has no size limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import scoring as S
from postpulse.functions.text import sentences, utf16_length, words
from postpulse.operators.records import RECORD_KEY, passes_language_gate

INLINE_LIMIT = 50_000


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One weight per normalized word: trimmed, lower-cased, largest weight kept."""
    word = F.lower(F.regexp_replace(F.col("word"), r"^\s+|\s+$", ""))
    return (lexicon.select(word.alias("word"), F.col("weight").cast("int").alias("weight"))
            .filter(F.col("word").isNotNull() & (F.col("word") != "") & F.col("weight").isNotNull())
            .groupBy("word").agg(F.max("weight").alias("weight")))


def inline_lexicon(entries: DataFrame, limit: int | None = None) -> Column | None:
    """The lexicon as a constant map, or None when it has more than ``limit`` words.

    At most ``limit + 1`` rows are fetched, so the size check itself is bounded.
    """
    limit = INLINE_LIMIT if limit is None else limit
    rows = entries.select("word", "weight").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return S.lexicon_map((r["word"], r["weight"]) for r in rows)


def _score_by_join(df: DataFrame, key: list[str], sentence_col: str, entries: DataFrame) -> DataFrame:
    """Exact lexicon score for lexicons too large to inline: explode, join, sum back."""
    with_words = df.select(*key, words(F.col(sentence_col)).alias("_w"))
    ws = F.col("_w")
    exploded = with_words.select(*key, F.posexplode(F.arrays_zip(ws.alias("w"), S.negated_flags(ws).alias("neg")))
                                 .alias("wpos", "wn"))
    flat = exploded.select(*key, F.col("wn.w").alias("word"), F.col("wn.neg").alias("neg"))
    joined = flat.join(entries, "word", "inner")
    sums = joined.groupBy(*key).agg(
        F.sum(F.when(F.col("neg"), -F.col("weight")).otherwise(F.col("weight"))).cast("int").alias("_score"))
    return (df.join(sums, key, "left")
            .withColumn("score", F.coalesce(F.col("_score"), F.lit(0)).cast("int")).drop("_score"))


def add_score(df: DataFrame, key: list[str], sentence_col: str, entries: DataFrame,
              limit: int | None = None) -> DataFrame:
    """Adds ``score``, ``class`` and ``sentiment`` for the sentence in ``sentence_col``.

    ``key`` must identify rows of ``df``; it is used only on the join path.
    """
    lex = inline_lexicon(entries, limit)
    if lex is not None:
        scored = df.withColumn("score", S.lexicon_score(words(F.col(sentence_col)), lex).cast("int"))
    else:
        scored = _score_by_join(df, key, sentence_col, entries)
    cls = S.score_class(F.col("score"))
    return scored.withColumn("class", cls).withColumn("sentiment", S.sentiment_label(F.col("class")))


def post_sentences(posts: DataFrame) -> DataFrame:
    """One row per sentence of each post with text: pos from 0, length in code points."""
    return (posts.filter(F.col("text").isNotNull())
            .select(*RECORD_KEY, "post_id", F.posexplode(sentences(F.col("text"))).alias("pos", "sentence"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("n_chars", F.length("sentence").cast("int")))


def sentence_sentiments(posts: DataFrame, entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Every sentence with its score, class 0..4 and sentiment label."""
    sents = post_sentences(posts)
    return add_score(sents, RECORD_KEY + ["pos"], "sentence", entries, limit).select(
        *RECORD_KEY, "pos", "sentence", "score", "class", "sentiment")


def with_main_sentence(posts: DataFrame, utf16: bool = False) -> DataFrame:
    """Adds ``main_pos`` and ``main_sentence``: the longest sentence, first on ties.

    Length is in code points, or in UTF-16 code units with ``utf16=True``.
    Posts without sentences (NULL or blank text) are dropped. No shuffle: the
    choice is an array maximum inside the row, handed on by a generator: a filter
    on it would be pushed down and split the sentences a second time.
    """
    sents = sentences(F.col("text"))
    measure = utf16_length if utf16 else F.length
    ranked = F.transform(sents, lambda s, i: F.struct(measure(s).alias("n"), (-i).alias("neg_pos"),
                                                      s.alias("sentence")))
    best = F.filter(F.array(F.array_max(ranked)), lambda b: b.isNotNull())
    return (posts.filter(F.col("text").isNotNull())
            .select("*", F.explode(best).alias("_best"))
            .withColumn("main_pos", (-F.col("_best.neg_pos")).cast("int"))
            .withColumn("main_sentence", F.col("_best.sentence"))
            .drop("_best"))


def main_sentiment(posts: DataFrame, entries: DataFrame, utf16: bool = False,
                   limit: int | None = None) -> DataFrame:
    """Posts with at least one sentence, labelled by their main sentence."""
    main = with_main_sentence(posts, utf16)
    return add_score(main, RECORD_KEY, "main_sentence", entries, limit)


def post_main_sentiment(posts: DataFrame, entries: DataFrame, utf16: bool = False,
                        limit: int | None = None) -> DataFrame:
    return main_sentiment(posts, entries, utf16, limit).select(
        *RECORD_KEY, "post_id", "main_pos", "class", "sentiment")


def scored_posts(posts: DataFrame, entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Analysed posts: gate-passing posts with sentences, with sentiment and mood vector.

    ``posts`` must carry ``event_time`` (see ``with_event_time``); other
    columns of ``posts`` are kept for later joins and filters.
    """
    gated = posts.filter(passes_language_gate(F.col("lang")))
    scored = main_sentiment(gated, entries, limit=limit)
    return scored.select("*", *S.mood_columns(F.col("sentiment")))


SCORED_COLUMNS = RECORD_KEY + ["post_id", "screen_name", "text", "event_time", "class", "sentiment",
                               "negative", "neutral", "positive"]
