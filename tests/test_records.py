"""Language gate, parsing, event time and quarantine on hand-made records."""

from pyspark.sql import functions as F

from postpulse.operators import records as R
from tests.helpers import feed

# Gate cases: value, verdict, passes the gate, analysable afterwards.
GATE_CASES = [
    ('{"lang":"en","text":"a","created_at":"Sat Mar 14 09:00:01 +0000 2026"}', "accepted", True, True),
    ('{"lang":"en","text":"","created_at":"Sat Mar 14 09:00:01 +0000 2026"}', "accepted", True, False),
    ('{"lang":"es","text":"a"}', "wrong_language", False, None),
    ('{"lang":"EN","text":"a"}', "wrong_language", False, None),
    ('{"lang":"en-gb","text":"a"}', "wrong_language", False, None),
    ('{"lang":"es"}', "malformed", True, False),
    ('{"text":"a","created_at":"Sat Mar 14 09:00:01 +0000 2026"}', "malformed", True, True),
    ('{"lang":null,"text":"a","created_at":"Sat Mar 14 09:00:01 +0000 2026"}', "malformed", True, True),
    ('{"lang":5,"text":"a","created_at":"Sat Mar 14 09:00:01 +0000 2026"}', "malformed", True, True),
    ('{broken', "malformed", True, False),
    (None, "malformed", True, False),
    ('[1, 2]', "malformed", True, False),
]


def test_verdicts_and_gate(spark):
    f = feed(spark, [c[0] for c in GATE_CASES])
    recs = R.inspect_records(f)
    got = {r["record_offset"]: r["verdict"] for r in R.record_verdicts(recs).collect()}
    assert got == {i: c[1] for i, c in enumerate(GATE_CASES)}
    passed = {r["record_offset"] for r in R.english_gate(recs).collect()}
    assert passed == {i for i, c in enumerate(GATE_CASES) if c[2]}
    quarantined = {r["record_offset"] for r in R.text_quarantine(recs).collect()}
    assert quarantined == {i for i, c in enumerate(GATE_CASES) if c[2] and not c[3]}


def test_notices_are_dropped_everywhere(spark):
    values = ['{"delete":{"status":{"id":1}}}', '{"limit":{"track":5}}', '{"scrub_geo":null}',
              '{"warning":{"code":"FALLING_BEHIND"}}', '{"text":"has a \\"delete\\" word","lang":"en"}']
    recs = R.inspect_records(feed(spark, values))
    assert [r["record_offset"] for r in R.record_verdicts(recs).collect()] == [4]
    assert R.parse_posts(recs).count() == 1


def test_typed_fields(spark):
    values = ['{"id":12,"user":{"id":9223372036854775807,"screen_name":"Ab"},"lang":"en",'
              '"text":"tab\\there \\ud83d\\ude00","coordinates":{"coordinates":[-122.5,37]}}',
              '{"id":"12","user":{"id":1.5},"coordinates":{"coordinates":[1,2,3]}}',
              '{"id":18446744073709551615,"coordinates":{"coordinates":["1",2]}}',
              '{"id":1e3,"user":null,"coordinates":null}']
    rows = {r["record_offset"]: r for r in R.parse_posts(R.inspect_records(feed(spark, values))).collect()}
    assert rows[0]["post_id"] == 12 and rows[0]["user_id"] == 9223372036854775807
    assert rows[0]["text"] == "tab\there \U0001F600" and rows[0]["screen_name"] == "Ab"
    assert (rows[0]["lon"], rows[0]["lat"]) == (-122.5, 37.0)
    for i in (1, 2, 3):
        assert rows[i]["post_id"] is None and rows[i]["lon"] is None and rows[i]["user_id"] is None


def test_event_time_forms(spark):
    cases = {"Sat Mar 14 09:00:01 +0000 2026": "2026-03-14 09:00:01",
             "Mon Mar 14 09:00:01 +0000 2026": "2026-03-14 09:00:01",
             "2026-03-14T09:00:00Z": None, "Sat Mar 14 09:00:01 +0100 2026": None,
             "Sat Feb 30 09:00:01 +0000 2026": None, None: None}
    import json
    values = [json.dumps({"id": i, "created_at": c}) for i, c in enumerate(cases)]
    out = R.with_event_time(R.parse_posts(R.inspect_records(feed(spark, values))))
    got = {r["record_offset"]: (r["event_time"].strftime("%Y-%m-%d %H:%M:%S") if r["event_time"] else None)
           for r in out.collect()}
    assert got == dict(enumerate(cases.values()))
    ms = out.filter(F.col("record_offset") == 0).first()["event_ms"]
    assert ms == 1773478801000


def test_strict_mode_raises(spark):
    import pytest
    recs = R.inspect_records(feed(spark, ['{"lang":"en","text":" "}']))
    with pytest.raises(Exception):
        R.require_analysable(recs).collect()


def test_strict_mode_raises_whichever_columns_are_used(spark):
    import pytest
    recs = R.inspect_records(feed(spark, ['{"id":1,"lang":"en","text":null}']))
    with pytest.raises(Exception, match="unanalysable record"):
        R.require_analysable(recs).select("post_id").collect()


def test_only_plain_white_space_is_blank(spark):
    from postpulse.functions.text import is_blank
    texts = spark.createDataFrame([("", True), (" \t\r\n", True), ("\u2028", False), (" \u0085", False)], "t string, blank boolean")
    assert texts.filter(is_blank(F.col("t")) != F.col("blank")).count() == 0


def test_percentages_beyond_their_type_are_null(spark):
    from postpulse.functions.shares import truncated_percent
    rows = spark.createDataFrame([(29, 100, 28), (99999999999, 1, None), (1, 0, 0)], "part long, total long, percent int")
    assert rows.filter(~truncated_percent(F.col("part"), F.col("total")).eqNullSafe(F.col("percent"))).count() == 0


def test_chosen_fields_equal_those_of_a_full_reading(spark):
    f = feed(spark, [c[0] for c in GATE_CASES])
    some = R.inspect_records(f, only=("lang", "text", "verdict"))
    assert some.columns == [*f.columns, "is_object", "is_notice", "lang", "text", "verdict"]
    assert some.collect() == R.inspect_records(f).select(*some.columns).collect()
