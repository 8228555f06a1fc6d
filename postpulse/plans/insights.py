"""Jobs that judge the feed itself: reach, influence, raters, late boards, removals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import network as N
from postpulse.operators import tallies as T
from postpulse.operators.agreement import rater_agreement as agreement_of
from postpulse.operators.records import RECORD_KEY, parse_posts
from postpulse.operators.removals import apply_removals, removal_notices, removed_or_withdrawn
from postpulse.plans import base
from postpulse.session import run_dir, shared_dir, written
from postpulse.sources.parts import PART, RECORDS_PER_PART, parts_of, read_parts, record_part, replace_parts
from postpulse.sources.tables import read_feed, read_table


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag, how many authors use it and how much comes from the busiest."""
    return N.hashtag_reach(base.scored(spark, data_dir))


def influential_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users scored by who mentions them, however often."""
    shared_dir(spark)
    return N.influence(N.mention_links(base.scored(spark, data_dir)))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator, and the scorer, agrees with the others."""
    return agreement_of(read_table(spark, data_dir, "labeled_posts"), base.scored(spark, data_dir))


def late_board_changes(spark: SparkSession, data_dir: str, allowance: int = T.SLIDE) -> DataFrame:
    """How each window's final top ten differs from the one first shown."""
    return T.late_board_changes(base.scored(spark, data_dir), allowance)


def compliant_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    records_per_part: int = RECORDS_PER_PART) -> DataFrame:
    """Stored posts after all removal notices, in a table that later runs add to.

    Notices are stored too, so they also work on posts that arrive after them. A run
    writes the parts that its posts come into and those with stored posts that its
    notices change. Removed posts are then in no file of the table.
    """
    table_dir = table_dir or run_dir(spark, "compliant_posts")
    folder, known = os.path.join(table_dir, "posts"), os.path.join(table_dir, "notices")
    notices = written(removal_notices(read_feed(spark, data_dir)), "notices")
    posts = written(parse_posts(base.records(spark, data_dir)).withColumn(PART, record_part(records_per_part)), "posts")
    stored, touched = read_parts(spark, folder), parts_of(posts)
    if stored is not None:
        touched |= parts_of(removed_or_withdrawn(stored, notices))
        others = stored.filter(F.col(PART).isin(sorted(touched))).join(posts.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        posts = posts.unionByName(others)
    notices.write.mode("append").parquet(known)
    return replace_parts(apply_removals(posts, spark.read.schema(notices.schema).parquet(known).distinct()), folder, touched)
