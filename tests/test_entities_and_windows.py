"""Hashtags, mentions, quoted-field quirks, panes and sliding windows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import json_string_literal
from postpulse.operators import entities as E
from postpulse.operators import tallies as T
from postpulse.plans import base, trends
from tests.helpers import T0


def _scored(spark, texts):
    rows = [("posts_stream", 0, i, i, "u", t, T0, 2, "NEUTRAL", 0, 1, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, record_partition int, record_offset bigint, post_id bigint, "
                                       "screen_name string, text string, event_time timestamp, class int, "
                                       "sentiment string, negative int, neutral int, positive int")


def test_entity_rules(spark):
    texts = ["#first mid #last", "a #x #x #X", "a #x, # @ b", "a\n#x b #y\nz c", "mail a@b.c @bob: hi",
             "ends with #", "RT @name: hi a#b"]
    s = _scored(spark, texts)
    tags = {}
    for r in E.hashtag_occurrences(s).collect():
        tags.setdefault(r["record_offset"], []).append((r["pos"], r["label"]))
    assert tags == {0: [(0, "#first"), (2, "#last")], 1: [(1, "#x"), (2, "#x"), (3, "#X")], 2: [(1, "#x,")],
                    3: [(2, "#y\nz")]}
    ments = sorted((r["record_offset"], r["label"]) for r in E.mention_occurrences(s).collect())
    assert ments == [(4, "@bob:"), (6, "@name:")]


def test_json_string_literal(spark):
    df = spark.createDataFrame([('a "q" \\ \n\t\b\f\r \x01 é😀',)], "s string")
    assert df.select(json_string_literal(F.col("s"))).first()[0] == \
        '"a \\"q\\" \\\\ \\n\\t\\b\\f\\r \\u0001 é😀"'


def _direct_windows(entries, length=900, slide=6):
    w = F.window("t", f"{length} seconds", f"{slide} seconds")
    return (entries.filter(F.col("t").isNotNull()).groupBy("board", w.alias("w"), "label")
            .agg(*T.mood_sums())
            .select("board", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "label", *T.TALLY_COLUMNS))


rows_strategy = st.lists(st.tuples(st.integers(0, 4000), st.sampled_from(["a", "b", "c", None]),
                                   st.integers(0, 2)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_panes_equal_direct_windows(spark, rows):
    data = [("hashtags", lab, T0 + dt.timedelta(seconds=s), int(m == 0), int(m == 1), int(m == 2))
            for s, lab, m in rows]
    entries = spark.createDataFrame(data, "board string, label string, t timestamp, negative int, "
                                          "neutral int, positive int")
    def key(r):
        return tuple((x is None, x if x is not None else 0) if not isinstance(x, str) else (False, x) for x in r)
    got = sorted(T.sliding_tallies(entries).collect(), key=key)
    want = sorted(_direct_windows(entries).collect(), key=key)
    assert got == want
    assert all(r["total"] == r["negative"] + r["neutral"] + r["positive"] for r in got)


def test_every_row_in_150_windows(spark):
    entries = spark.createDataFrame([("totals", None, T0 + dt.timedelta(seconds=7), 1, 0, 0)],
                                    "board string, label string, t timestamp, negative int, neutral int, "
                                    "positive int")
    w = T.sliding_tallies(entries).collect()
    assert len(w) == 150 and all(r["total"] == 1 for r in w)
    assert min(r["window_start"] for r in w) == T0 + dt.timedelta(seconds=6 - 894)


def test_restart_fixture_windows(spark):
    base = dt.datetime(2024, 1, 1)
    data = [(s, lab) for s, lab in [(0, "a"), (5, "a"), (6, "b"), (60, "a"), (899, "b"), (900, "b")]]
    entries = spark.createDataFrame([("hashtags", lab, base + dt.timedelta(seconds=s), 0, 1, 0) for s, lab in data],
                                    "board string, label string, t timestamp, negative int, neutral int, "
                                    "positive int")
    got = {(r["label"], int((r["window_end"] - base).total_seconds())): r["total"]
           for r in T.sliding_tallies(entries).collect()}
    want_a = {6: 2, 12: 2, 66: 3, 900: 3, 906: 1, 912: 1}
    want_b = {12: 1, 66: 1, 900: 2, 906: 3, 912: 2, 966: 2, 1794: 2, 1800: 1}
    for end, n in want_a.items():
        assert got.get(("a", end)) == n
    for end, n in want_b.items():
        assert got.get(("b", end)) == n
    assert ("a", 966) not in got and ("b", 1806) not in got and ("b", 6) not in got


def test_top_k_ties_and_limit(spark):
    tallies = spark.createDataFrame(
        [("hashtags", T0, T0, lab, n, 0, n, 0) for lab, n in
         [("#b", 3), ("#a", 3), ("#c", 5)] + [(f"#z{i:02d}", 1) for i in range(12)]],
        "board string, window_start timestamp, window_end timestamp, label string, total bigint, "
        "negative bigint, neutral bigint, positive bigint")
    top = T.top_k(tallies, 10).orderBy("rank").collect()
    assert [r["label"] for r in top[:4]] == ["#c", "#a", "#b", "#z00"]
    assert len(top) == 10 and [r["rank"] for r in top] == list(range(1, 11))
    assert "WindowGroupLimit" in T.top_k(tallies, 10)._jdf.queryExecution().executedPlan().toString()


def test_author_mention_pair_splits_at_last_space(spark):
    # Made-up names; the second author holds a space, which no mention does.
    rows = [("alice", "@bob"), ("big cat", "@x_1"), ("", "@y")]
    df = spark.createDataFrame(rows, "a string, m string").select(F.concat_ws(" ", "a", "m").alias("label"))
    got = [tuple(r) for r in df.select(T.pair_author(F.col("label")), T.pair_mention(F.col("label"))).collect()]
    assert got == rows


def test_top_rising_compares_with_the_window_one_length_earlier(spark):
    w0 = T0
    w1 = T0 + dt.timedelta(seconds=900)
    rows = [("hashtags", w0, "#a", 5), ("hashtags", w1, "#a", 7),   # grew by 2
            ("hashtags", w0, "#b", 9), ("hashtags", w1, "#b", 3),   # shrank: left out
            ("hashtags", w1, "#c", 2),                              # new: grew by 2, smaller total
            ("hashtags", w1, "#d", 4),                              # new: grew by 4
            ("hashtags", w0 + dt.timedelta(seconds=6), "#e", 1)]    # no window 900 s before it
    tallies = (spark.createDataFrame(rows, "board string, window_start timestamp, label string, total bigint")
               .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(900))))
    got = {(r["window_start"], r["rank"], r["label"], r["previous_total"], r["growth"])
           for r in T.top_rising(tallies, k=2).collect()}
    assert got == {(w0, 1, "#b", 0, 9), (w0, 2, "#a", 0, 5),
                   (w1, 1, "#d", 0, 4), (w1, 2, "#a", 5, 2),
                   (w0 + dt.timedelta(seconds=6), 1, "#e", 0, 1)}


def test_ranks_of_a_window_spread_over_tasks(spark):
    """Ties reach across ranges; a third of all rows lie in one window."""
    rows = [("hashtags", window, f"#{label}", label % 7 + 1) for window in (0, 6, 12) for label in range(600 if window == 6 else 150)]
    rows += [("authors", 6, f"u{label}", 1) for label in range(50)]
    tallies = spark.createDataFrame(rows, "board string, window_start int, label string, total long").repartition(4)
    large = T.rank_large_boards(tallies, rows_per_task=90)
    whole = T.rank_boards(tallies).select(*large.columns)
    assert large.count() == len(rows) and large.exceptAll(whole).isEmpty()


def test_board_ranks_do_not_depend_on_how_they_are_spread(spark, data_root):
    data = f"{data_root}/sf0.001"
    one, several = trends.board_ranks(spark, data), trends.board_ranks(spark, data, rows_per_task=20)
    assert one.count() > 0 and one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty()


def test_history_summed_in_blocks_gives_the_same_windows(spark):
    seconds = [0, 3, 50, 59, 60, 61, 118, 119, 120, 500, 501, 3_599]
    entries = spark.createDataFrame([("hashtags", f"#{s % 2}", T0 + dt.timedelta(seconds=s), 0, 1, 0) for s in seconds],
                                    "board string, label string, t timestamp, negative int, neutral int, positive int")
    whole, blocks = (T.sliding_tallies(entries, 60, 6, block) for block in (None, 120))
    assert whole.count() > 0 and whole.exceptAll(blocks).isEmpty() and blocks.exceptAll(whole).isEmpty()
    assert "_block" in blocks._jdf.queryExecution().executedPlan().toString()


def test_a_label_used_once_is_ranked_in_few_rows(spark):
    """150 windows hold it; its runs cover each of them once."""
    stretches = spark.createDataFrame([("hashtags", f"#{n}", 1, 0, 1, 0, n * 6, n * 6 + 900) for n in range(130)],
                                      "board string, label string, total long, negative long, neutral long, positive long, ws long, next_ws long")
    runs = T.aligned_runs(stretches)
    assert runs.count() <= 14 * 130
    covered, whole = T.windows_of_stretches(runs), T.windows_of_stretches(stretches)
    assert covered.count() == 150 * 130 and covered.exceptAll(whole).isEmpty()


def test_top_of_runs_is_the_top_of_all_windows(spark, data_root):
    entries = T.board_entries(base.scored(spark, f"{data_root}/sf0.001")).localCheckpoint()
    found, want = T.top_k_of_entries(entries, 3), T.top_k(T.sliding_tallies(entries), 3)
    assert want.count() > 0 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_only_labels_that_can_reach_the_board_are_ranked(spark):
    """Two labels hold 5 or more all the time, so of the many small ones none is left; a late rise is."""
    rows = [("hashtags", "#a", 9, 0, 384), ("hashtags", "#b", 5, 0, 192), ("hashtags", "#b", 7, 192, 384),
            ("hashtags", "#rise", 4, 0, 300), ("hashtags", "#rise", 6, 300, 384), ("hashtags", None, 5, 60, 66),
            ("authors", "u", 1, 0, 6)] + [("hashtags", f"#{n}", n % 4 + 1, 0, 384) for n in range(50)]
    stretches = spark.createDataFrame([(board, label, n, 0, n, 0, ws, end) for board, label, n, ws, end in rows],
                                      "board string, label string, total long, negative long, neutral long, positive long, ws long, next_ws long")
    left = T.contenders(stretches, 2)
    assert {(r["label"], r["total"]) for r in left.collect()} == {
        ("#a", 9), ("#b", 5), ("#b", 7), ("#rise", 6), (None, 5), ("u", 1)}
    found, want = (T.top_k(T.windows_of_stretches(s), 2) for s in (left, stretches))
    assert want.count() > 0 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def _exchanges_after_expansion(df) -> int:
    """How many shuffles lie above the step that makes a row for every window."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index("Generate explode(sequence(")].count("Exchange ")


def test_full_ranking_shuffles_no_row_of_single_windows(spark, data_root):
    assert _exchanges_after_expansion(trends.board_ranks(spark, f"{data_root}/sf0.001")) == 0
