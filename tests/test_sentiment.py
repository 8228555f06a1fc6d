"""Sentences, lexicon scores and the main-sentence rule."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators import records as R
from postpulse.operators import sentiment as S
from tests.helpers import feed, post

LEXICON = [("love", 2), ("great", 2), ("good", 1), ("bad", -1), ("terrible", -2), ("awful", -2)]

# text, main sentence position, class, label
CASES = [
    ("What a terrible crash!", 0, 0, "NEGATIVE"),
    ("Good. This is a bad day.", 1, 1, "NEGATIVE"),
    ("This is not good.", 0, 1, "NEGATIVE"),
    ("I opened the page.", 0, 2, "NEUTRAL"),
    ("good but bad", 0, 2, "NEUTRAL"),
    ("...", 0, 2, "NEUTRAL"),
    ("So good. Too bad.", 0, 3, "POSITIVE"),
    ("Wow!!! v1.2 is great", 1, 4, "POSITIVE"),
    ("never bad, not not good", 0, 2, "NEUTRAL"),
]


@pytest.fixture
def lexicon(spark):
    return S.lexicon_entries(spark.createDataFrame(LEXICON, "word string, weight int"))


@pytest.fixture
def posts(spark):
    values = [post(i, t) for i, (t, *_) in enumerate(CASES)] + [post(100, None), post(101, "  \n\t ")]
    return R.with_event_time(R.parse_posts(R.inspect_records(feed(spark, values))))


@pytest.mark.parametrize("limit", [None, 0])
def test_main_sentiment(posts, lexicon, limit):
    out = {r["record_offset"]: r for r in S.post_main_sentiment(posts, lexicon, limit=limit).collect()}
    assert set(out) == set(range(len(CASES)))
    for i, (_, pos, cls, label) in enumerate(CASES):
        assert (out[i]["main_pos"], out[i]["class"], out[i]["sentiment"]) == (pos, cls, label), CASES[i]


def test_inline_and_joined_lexicon_agree(posts, lexicon):
    a = S.sentence_sentiments(posts, lexicon, limit=None)
    b = S.sentence_sentiments(posts, lexicon, limit=0)
    assert sorted(a.collect()) == sorted(b.collect())


def test_sentence_split(spark, lexicon):
    text = "a.  b!\tc?\rd\ne.f Wow!!!x  end. "
    p = R.parse_posts(R.inspect_records(feed(spark, [post(1, text)])))
    got = [r["sentence"] for r in S.post_sentences(p).orderBy("pos").collect()]
    assert got == ["a.", "b!", "c?", "d", "e.f Wow!!!x  end."]


def test_utf16_length_changes_choice(spark, lexicon):
    text = "\U0001F600\U0001F600\U0001F600 bad. good abcd."
    p = R.parse_posts(R.inspect_records(feed(spark, [post(1, text)])))
    cp = S.post_main_sentiment(p, lexicon).first()
    u16 = S.post_main_sentiment(p, lexicon, utf16=True).first()
    assert (cp["main_pos"], cp["sentiment"]) == (1, "POSITIVE")
    assert (u16["main_pos"], u16["sentiment"]) == (0, "NEGATIVE")


def test_lexicon_cleaning(spark):
    raw = spark.createDataFrame([("Great", 2), ("great", 1), (" awful", -2), ("meh", None), (None, 1),
                                 ("", 1), ("superb", 5), ("naïve", -1)], "word string, weight int")
    got = {r["word"]: r["weight"] for r in S.lexicon_entries(raw).collect()}
    assert got == {"great": 2, "awful": -2, "superb": 5, "naïve": -1}


def test_scored_posts_mood_sums(posts, lexicon):
    s = S.scored_posts(posts, lexicon)
    assert s.filter((F.col("negative") + F.col("neutral") + F.col("positive")) != 1).count() == 0
    assert s.count() == len(CASES)
