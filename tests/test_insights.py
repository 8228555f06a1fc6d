"""Reach, influence, raters, late boards, removals and display history on small known rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postpulse.operators import network as N
from postpulse.operators import results as RS
from postpulse.operators import tallies as T
from postpulse.operators.agreement import rater_agreement
from postpulse.operators.records import inspect_records, with_event_time
from postpulse.operators.sentiment import scored_posts
from postpulse.plans import insights
from tests.helpers import T0, feed, post


def _scored(spark, values, **kw):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int")
    return scored_posts(with_event_time(inspect_records(feed(spark, values, **kw)).filter("is_object")), lexicon)


def test_reach_merges_spellings_and_finds_the_busiest_author(spark):
    values = [post(1, "#Tag #TAG! x", user_id=5), post(2, "#tag,", user_id=3), post(3, "#tag", user_id=3),
              post(4, "#!! # #Été2", user_id=None)]
    rows = {r["tag"]: tuple(r)[1:] for r in N.hashtag_reach(_scored(spark, values)).collect()}
    assert rows == {"#tag": (4, 4, 2, 3, 0.5), "#été2": (1, 1, 0, None, 0.0)}


def test_influence_solves_the_equation(spark):
    values = [post(1, "@b @B @c!", user="A"), post(2, "@c", user="b"), post(3, "@a", user="c"), post(4, "@a @d", user="c"),
              post(5, "@a", user="a"), post(6, "@ @!", user="e"), post(7, "@a", user=None)]
    got = {r["user"]: (r["score"], r["mentioned_by"]) for r in N.influence(N.mention_links(_scored(spark, values))).collect()}
    links = {"a": ["b", "c"], "b": ["c"], "c": ["a", "d"], "d": []}
    score = dict.fromkeys(links, 0.25)
    for _ in range(300):
        idle = sum(score[u] for u in links if not links[u])
        score = {v: 0.15 / 4 + 0.85 * (idle / 4 + sum(score[u] / len(links[u]) for u in links if v in links[u]))
                 for v in links}
    assert {u: n for u, (_, n) in got.items()} == {"a": 1, "b": 1, "c": 2, "d": 1}
    assert sum(s for s, _ in got.values()) == pytest.approx(1)
    assert all(got[u][0] == pytest.approx(score[u], rel=0.01) for u in links)


def test_influence_without_links(spark):
    assert N.influence(N.mention_links(_scored(spark, [post(1, "quiet")]))).collect() == []


def test_raters_are_compared_with_the_other_annotators(spark):
    labels = spark.createDataFrame(
        [(1, 0, "x", T0), (1, 4, "x", T0 + dt.timedelta(hours=1)), (1, 3, "y", T0), (1, 3, "y", T0), (1, 2, "z", T0),
         (2, 1, "x", T0), (3, None, "y", T0), (3, 9, "y", T0)],
        "post_id bigint, label int, annotator string, labeled_at timestamp")
    scored = _scored(spark, [post(1, "good"), post(1, "bad"), post(2, "bad"), post(9, "bad")])
    got = {(r["kind"], r["rater"]): tuple(r)[2:] for r in rater_agreement(labels, scored).collect()}
    assert got == {("annotator", "x"): (2, 2, 1, 0.5), ("annotator", "y"): (1, 2, 1, 0.5),
                   ("annotator", "z"): (1, 2, 0, 0.0), ("scorer", "scorer"): (2, 4, 3, 0.75)}
    none = rater_agreement(labels.limit(0), scored).collect()
    assert [tuple(r) for r in none] == [("scorer", "scorer", 0, 0, 0, None)]


def test_late_changes_equal_boards_made_from_the_posts_that_had_arrived(spark):
    values = [post(i, f"#t{i % 3} @u{i % 5}", at=T0 + dt.timedelta(seconds=(i * 7) % 60), user=f"u{i % 4}") for i in range(30)]
    scored = _scored(spark, values).withColumn(
        "arrival_time", F.col("event_time") + F.expr("make_dt_interval(0, 0, 0, post_id % 6 * 10)"))
    got = {(r["board"], r["window_end"]): (r["labels"], r["missing"], r["moved"])
           for r in T.late_board_changes(scored, allowance=6, k=3, length=30, slide=6).collect()}
    final = T.top_k(T.sliding_tallies(T.board_entries(scored, T.BOARDS), 30, 6), 3).collect()
    want = {}
    for end in {r["window_end"] for r in final}:
        had = scored.filter(F.col("arrival_time") < F.lit(end + dt.timedelta(seconds=6)))
        first = {(r["board"], r["label"]): r["rank"] for r in T.top_k(
            T.sliding_tallies(T.board_entries(had, T.BOARDS), 30, 6).filter(F.col("window_end") == F.lit(end)), 3).collect()}
        for board in T.BOARDS:
            rows = [r for r in final if r["board"] == board and r["window_end"] == end]
            ranks = [(r["rank"], first.get((board, r["label"]))) for r in rows]
            if rows:
                want[board, end] = (len(rows), sum(f is None for _, f in ranks),
                                    sum(f is not None and f != r for r, f in ranks))
    assert got == want and any(m for _, m, _ in want.values()) and any(m for _, _, m in want.values())


def test_removals_work_on_earlier_and_later_posts(spark, tmp_path):
    place = {"lon": 1.0, "lat": 2.0}
    runs = [[post(1, "a", user_id=7, **place), post(2, "b", user_id=7, **place), post(3, "c", user_id=8, **place),
             post(None, "d", user_id=7, **place), json.dumps({"delete": {"status": {"id": 5, "user_id": 7}}}),
             json.dumps({"delete": {"status": {"id": "3"}}})],
            [post(5, "e"), post(6, "f", user_id=None, **place), json.dumps({"delete": {"status": {"id": 1}}}),
             json.dumps({"scrub_geo": {"user_id": 7, "up_to_status_id": 2}})]]
    for i, values in enumerate(runs):
        feed(spark, values, topic=f"t{i}").write.parquet(str(tmp_path / f"run{i}" / "feed.parquet"))
    table = str(tmp_path / "table")
    for i in (0, 1, 1, 0):
        out = insights.compliant_posts(spark, str(tmp_path / f"run{i}"), table)
    assert sorted((r["text"], r["lon"]) for r in out.collect()) == [("b", None), ("c", 1.0), ("d", 1.0), ("f", 1.0)]


def test_display_periods(spark):
    def at(s):
        return T0 + dt.timedelta(seconds=s)

    shown = [(3, ["a"]), (1, ["a"]), (5, ["b"]), (5, ["a"]), (7, ["a"]), (6, None)]
    rows = [(1, at(s), "r", str(v), v, None, v, v, v) for s, v in shown]
    decoded = spark.createDataFrame(rows, "dashboard_id bigint, received_at timestamp, route string, form_body string, "
                                    + ", ".join(f"{c} array<string>" for c in RS.SERIES))
    got = sorted((r["shown_from"], r["shown_until"], r["s_label"]) for r in RS.dashboard_state_history(decoded).collect())
    assert got == [(at(1), at(5), ["a"]), (at(5), at(7), ["b"]), (at(7), None, ["a"])]
