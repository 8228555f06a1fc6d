"""Jobs that write tables: reruns and overlapping runs replace rows."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from postpulse.plans import analysis, delivery, insights, trends
from postpulse.sources.tables import read_feed
from tests.helpers import T0, feed, post


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The small feed, and two overlapping parts of it."""
    whole = os.path.join(data_root, "sf0.001")
    work = tmp_path_factory.mktemp("parts")
    for name, rule in (("a", "record_offset % 3 < 2"), ("b", "record_offset % 3 > 0")):
        read_feed(spark, whole).filter(rule).write.parquet(str(work / name / "feed.parquet"))
        shutil.copy(os.path.join(whole, "lexicon.parquet"), work / name)
    return whole, str(work / "a"), str(work / "b")


@pytest.mark.parametrize("job", [delivery.redelivery_dedup, analysis.text_quarantine])
def test_overlapping_runs_give_the_table_of_the_whole_feed(spark, parts, tmp_path, job):
    whole, a, b = parts
    for part in (a, a, b):
        out = job(spark, part, str(tmp_path / "table"))
    assert _rows(out) == _rows(job(spark, whole)) and out.count() > 0


def test_backfill_replaces_the_hours_it_rebuilds(spark, parts, tmp_path):
    whole, a, _ = parts
    table = str(tmp_path / "table")
    want = _rows(trends.trend_tally_backfill(spark, whole, table))
    assert _rows(trends.trend_tally_backfill(spark, whole, table, (T0, T0 + dt.timedelta(hours=2)))) == want
    partly = _rows(trends.trend_tally_backfill(spark, a, table, (T0, T0 + dt.timedelta(hours=1))))
    assert partly != want
    assert [r for r in partly if r[1] >= T0 + dt.timedelta(hours=1)] == [r for r in want if r[1] >= T0 + dt.timedelta(hours=1)]


def test_backfill_rebuilds_whole_hours_and_empties_those_without_posts(spark, parts, tmp_path):
    whole, _, _ = parts
    table = str(tmp_path / "table")
    want = _rows(trends.trend_tally_backfill(spark, whole, table))
    half_past = T0 + dt.timedelta(minutes=30)
    assert _rows(trends.trend_tally_backfill(spark, whole, table, (half_past, half_past + dt.timedelta(hours=1)))) == want
    created = "from_json(value, 'created_at string').created_at"
    shutil.copy(os.path.join(whole, "lexicon.parquet"), tmp_path)
    read_feed(spark, whole).filter(f"not coalesce({created} like '% 11:%', true)").write.parquet(str(tmp_path / "feed.parquet"))
    fresh = _rows(trends.trend_tally_backfill(spark, str(tmp_path)))
    assert fresh != want and _rows(trends.trend_tally_backfill(spark, str(tmp_path), table)) == fresh
    assert _rows(trends.trend_tally_backfill(spark, whole, table)) == want


def test_a_later_batch_writes_only_the_parts_it_touches(spark, tmp_path):
    """A later batch repeats one early post and deletes another; parts that hold neither keep their files."""
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("part-*.parquet")}
    records = feed(spark, [post(i, f"text {i}") for i in range(100)])
    records.write.parquet(str(tmp_path / "a" / "feed.parquet"))
    later = feed(spark, [post(15, "text 15"), json.dumps({"delete": {"status": {"id": 37}}}), post(200, "new")],
                 T0 + dt.timedelta(hours=1))
    later.withColumn("record_offset", F.col("record_offset") + 100).write.parquet(str(tmp_path / "b" / "feed.parquet"))

    for job, changed in ((delivery.redelivery_dedup, {1, 10}), (insights.compliant_posts, {3, 10})):
        table = tmp_path / "table" / job.__name__
        job(spark, str(tmp_path / "a"), str(table), records_per_part=10)
        before = files()
        out = job(spark, str(tmp_path / "b"), str(table), records_per_part=10)
        after = {path: time for path, time in files().items() if before.get(path) != time and "/posts/" in path}
        assert {int(path.split("part=")[1].split("/")[0]) for path in after} == changed
        ids = [r["post_id"] for r in out.collect()]
        if job is delivery.redelivery_dedup:
            assert sorted(ids) == [*range(100), 200]
            assert out.filter("deliveries = 2").select("post_id", "record_offset").collect() == [(15, 15)]
        else:
            assert sorted(ids) == sorted([*range(37), *range(38, 100), 15, 200])
            assert spark.read.parquet(str(table / "posts")).filter("post_id = 37").count() == 0


def test_tables_of_an_empty_feed(spark, tmp_path):
    feed(spark, []).write.parquet(str(tmp_path / "feed.parquet"))
    for job in (delivery.redelivery_dedup, insights.compliant_posts, analysis.text_quarantine):
        assert job(spark, str(tmp_path)).collect() == []


def test_strict_analysis_fails_on_the_first_bad_record(spark, tmp_path):
    feed(spark, [post(1, "fine"), post(2, " ")]).write.parquet(str(tmp_path / "feed.parquet"))
    with pytest.raises(Exception, match="unanalysable record posts_stream 0 1 blank_text"):
        analysis.text_quarantine(spark, str(tmp_path), strict=True)
