"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from postpulse.plans import analysis, delivery, extras, subscription, trends
from postpulse.plans.reference_sql import all_sql
from tests.compare import diff, duck

JOBS = {}
for module in (analysis, trends, subscription, delivery, extras):
    for name in all_sql():
        job = getattr(module, name, None)
        if job is not None and job.__module__ == module.__name__:
            JOBS[name] = job


@pytest.fixture(scope="module")
def small(data_root):
    d = os.path.join(data_root, "sf0.001")
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_reference(spark, small, name):
    d, con = small
    df = JOBS[name](spark, d)
    assert diff(df, con, all_sql()[name]) is None
    assert df.count() > 0


@pytest.mark.parametrize("name", ["scored_posts", "top_hashtags", "text_quarantine", "language_counts"])
def test_matches_reference_on_odd_rows(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    assert diff(JOBS[name](spark, d), duck(d), all_sql()[name]) is None
