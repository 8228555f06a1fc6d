"""Approximate, sampled and learned jobs checked against exact answers and held-out labels."""

import json
import os

from pyspark.sql import functions as F

from postpulse.operators import approx as AP
from postpulse.operators import model as M
from postpulse.operators import tallies as T
from postpulse.plans import base, dashboard, extras, subscription, trends
from postpulse.plans.trends import trend_boards_of


def test_approx_top_hashtags_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    entries = T.board_entries(base.scored(spark, d), boards=(T.HASHTAGS,))
    exact = T.sliding_tallies(entries)
    n = exact.groupBy("window_start").agg(F.sum("total").alias("n"))
    tenth = (T.top_k(exact, 10).filter("rank = 10").select("window_start", F.col("total").alias("t10")))
    # A small capacity makes the sketches actually estimate.
    for capacity in (6, AP.CAPACITY):
        ap = AP.approx_top_labels(entries, 10, capacity=capacity)
        err = (ap.join(exact.select("window_start", "label", F.col("total").alias("x")), ["window_start", "label"])
               .join(n, "window_start")
               .agg(F.max(F.abs(F.col("x") - F.col("total")) / F.col("n"))).first()[0])
        assert err <= 3.5 / capacity
        if capacity == AP.CAPACITY:
            must = (exact.join(tenth, "window_start").join(n, "window_start")
                    .filter(F.col("total") > F.col("t10") + 0.01 * F.col("n")))
            assert must.join(ap, ["window_start", "label"], "left_anti").count() == 0
            want = exact.groupBy("window_start").agg(F.least(F.count("*"), F.lit(10)).alias("want"))
            got = ap.groupBy("window_start").count()
            assert got.join(want, "window_start", "full").filter(
                F.col("count").isNull() | (F.col("count") != F.col("want"))).count() == 0


def test_approx_board_is_full_when_every_label_is_used_once(spark):
    entries = spark.range(3_000).selectExpr("'hashtags' board", "timestamp'2026-03-14 09:00:00' t", "concat('#', id) label")
    top = AP.approx_top_labels(entries)
    assert {r["count"] for r in top.groupBy("window_start").count().collect()} == {10}


def test_approx_shuffles_sketches_instead_of_labels(spark):
    entries = spark.createDataFrame([], "board string, t timestamp, label string")
    plan = AP.pane_summaries(entries)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "label" not in exchanges[0] and "partial_approx_top_k_accumulate" in plan


def test_sampled_shares_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    est = extras.sampled_sentiment_shares(spark, d).alias("e")
    exact = trends.sentiment_window_shares(spark, d).filter("total >= 2000").alias("x")
    j = exact.join(est, "window_start", "left")
    r = j.agg(F.count(F.lit(1)).alias("n"),
              F.sum(F.col("e.estimated_total").isNull().cast("int")).alias("missing"),
              F.max(F.greatest(*[F.abs(F.col(f"x.{c}") - F.col(f"e.{c}"))
                                 for c in ("negative_pct", "neutral_pct", "positive_pct")])).alias("pts"),
              F.max(F.abs(F.col("e.estimated_total") / F.col("x.total") - 1)).alias("rel")).first()
    assert r["n"] > 0 and r["missing"] == 0 and r["pts"] <= 3 and r["rel"] <= 0.10


def test_model_weighs_only_terms_that_recur(spark):
    # Posts and labels made up for the test.
    texts = ["good day", "good night", "bad day", "bad luck", "plain words", "plain talk"]
    rows = lambda made: spark.createDataFrame([(5 * i + 1, t, 2.0, float(i // 2 % 3)) for i, t in enumerate(made)],
                                              "post_id long, text string, lex_class double, label double")
    model = M.fit(rows(texts))
    assert model.stages[-1].numFeatures < 20
    labels = M.predict(model, rows(texts).withColumn("class", F.lit(2)).drop("lex_class")).orderBy("post_id")
    assert [r["prediction"] for r in labels.collect()] == [0.0, 0.0, 1.0, 1.0, 2.0, 2.0]
    assert M.fit(rows(["one", "", "two"])).stages[-1].numFeatures < 20


def test_quoted_field_entities(spark):
    from postpulse.operators import records as R
    from postpulse.operators.entities import quoted_entities
    from tests.helpers import feed, post
    texts = ["#first mid #last", "a #x #x #X", "a #x, # @ b", "a\n#x b #y\nz c", "mail a@b.c @bob: hi", "ends with #"]
    recs = R.inspect_records(feed(spark, [post(i, t) for i, t in enumerate(texts)]))
    got = {}
    for r in quoted_entities(recs).collect():
        got.setdefault(r["record_offset"], []).append(r["token"])
    assert got == {0: ['#last"'], 1: ["#x", "#x", '#X"'], 2: ["#x,"], 3: ["#y\\nz"], 4: ["@bob:"], 5: ['#"']}


def test_dashboard_state_and_counter_shares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    series = dashboard.chart_series(spark, d)
    latest = dashboard.dashboard_latest_state(spark, d)
    brute = (series.groupBy("dashboard_id", "route").agg(F.max("received_at").alias("m")))
    assert latest.join(brute, ["dashboard_id", "route"]).filter(F.col("received_at") != F.col("m")).count() == 0
    assert latest.count() == brute.count()
    shares = dashboard.counter_message_shares(spark, d).collect()
    for r in shares:
        assert all(0 <= r[c] <= 100 or r["total"] == 0 for c in ("negative_pct", "neutral_pct", "positive_pct"))


def test_push_messages_round_trip_through_decoder(spark, data_root):
    from postpulse.operators import results as RS
    d = os.path.join(data_root, "sf0.001")
    msgs = trends.dashboard_push_messages(spark, d)
    received = msgs.select(F.lit(1).cast("bigint").alias("dashboard_id"),
                           F.col("window_end").alias("received_at"), "route",
                           F.concat(F.lit("JSON="), F.url_encode("payload")).alias("form_body"))
    decoded = RS.decode_updates(received)
    assert decoded.filter(F.col("reason").isNull() | (F.col("reason") == "length_mismatch")).count() == msgs.count()
    counters = trends.counter_payloads(spark, d)
    back = {r["window_end"]: json.loads(r["payload"]) for r in counters.collect()}
    for r in msgs.filter(F.col("route") == "update_tweet_counters").collect():
        assert json.loads(r["payload"]) == back[r["window_end"]]


def test_keyword_boards_equal_boards_of_matching_posts(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = trends.keyword_trend_boards(spark, d)
    keys = subscription.keyword_match_posts(spark, d).select("topic", "record_partition", "record_offset")
    want = trend_boards_of(base.scored(spark, d).join(keys, ["topic", "record_partition", "record_offset"],
                                                        "left_semi"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
