"""Plan shape: JVM-only expressions, pushed-down scans, single reads, map-side top-k."""

import os
import re

import pytest

from postpulse.plans import analysis, delivery, extras, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [analysis.scored_posts, trends.top_hashtags, trends.dashboard_push_messages])
def test_default_path_has_no_python_udf(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(analysis.record_verdicts(spark, os.path.join(data_root, "sf0.001")))
    assert "arrival_time" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_flagship_top_k_is_limited_before_shuffle(spark, data_root):
    plan = _plan(trends.top_hashtags(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [trends.hashtag_window_counts, trends.leaderboard_payloads, trends.dashboard_push_messages,
                                 trends.window_snapshot_as_of, delivery.deduplicated_sentiment_totals,
                                 extras.sampled_sentiment_shares, extras.approx_top_hashtags,
                                 trends.rising_hashtags, trends.author_mention_pairs])
def test_window_jobs_read_the_feed_once(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"FileScan parquet [^\n]*feed\.parquet", plan)) == 1
