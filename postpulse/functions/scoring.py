"""Lexicon sentiment of a sentence, on built-in expressions.

Words are summed by weight; a word directly after a negator counts with the
opposite sign. The sum is limited to -2..2 and shifted to a class 0..4, which
folds into NEGATIVE (0, 1), NEUTRAL (2) or POSITIVE (3, 4).
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that flip the sign of the word right after them.
NEGATORS = ("not", "no", "never")

# Sentiment labels in mood-vector order.
NEGATIVE, NEUTRAL, POSITIVE = "NEGATIVE", "NEUTRAL", "POSITIVE"


def lexicon_map(entries: Iterable[tuple[str, int]]) -> Column:
    """A constant lookup table from (word, weight) pairs: small maps, picked by the word's checksum.

    Spark searches a map from its start, so one map of all words would cost more the
    longer the lexicon is. The table is one JSON literal that Spark folds into a constant.
    """
    pairs = list(entries)
    maps: list[dict[str, int]] = [{} for _ in range(max(1, len(pairs)))]
    for word, weight in pairs:
        maps[zlib.crc32(word.encode()) % len(maps)][word] = int(weight)
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,int>>")


def word_weight(lexicon: Column, word: Column) -> Column:
    """The word's weight in a ``lexicon_map``; 0 for other words."""
    place = F.pmod(F.crc32(F.encode(word, "UTF-8")), F.size(lexicon)).cast("int")
    return F.coalesce(F.try_element_at(lexicon[place], word), F.lit(0))


def negated_flags(words: Column) -> Column:
    """For each word, whether the word before it is a negator.

    ``words`` should be a column reference: it is read once per element.
    """
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    return F.transform(words, lambda w, i: F.when(i > 0, F.array_contains(negators, words[i - 1]))
                       .otherwise(F.lit(False)))


def lexicon_score(words: Column, lexicon: Column) -> Column:
    """Sum of word weights with negation; words not in the lexicon weigh 0.

    One left fold over the words carries the running score and whether the
    previous word was a negator, so the words are read once.
    """
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    start = F.struct(F.lit(0).alias("score"), F.lit(False).alias("flip"))

    def step(acc: Column, w: Column) -> Column:
        weight = word_weight(lexicon, w)
        signed = F.when(acc["flip"], -weight).otherwise(weight)
        return F.struct((acc["score"] + signed).alias("score"),
                        F.array_contains(negators, w).alias("flip"))
    return F.aggregate(words, start, step, lambda acc: acc["score"])


def score_class(score: Column) -> Column:
    """Class 0..4 from a score; NULL stays NULL (``least``/``greatest`` skip NULL)."""
    return F.when(score.isNotNull(), F.least(F.greatest(score, F.lit(-2)), F.lit(2)) + 2).cast("int")


def sentiment_label(cls: Column) -> Column:
    """0 and 1 NEGATIVE, 2 NEUTRAL, 3 and 4 POSITIVE; anything else NULL."""
    return (F.when(cls.isin(0, 1), F.lit(NEGATIVE))
            .when(cls == 2, F.lit(NEUTRAL))
            .when(cls.isin(3, 4), F.lit(POSITIVE)))


def mood_columns(sentiment: Column) -> list[Column]:
    """One-hot (negative, neutral, positive); an unknown label gives zeros."""
    return [F.when(sentiment == F.lit(lab), 1).otherwise(0).cast("int").alias(name)
            for lab, name in ((NEGATIVE, "negative"), (NEUTRAL, "neutral"), (POSITIVE, "positive"))]
