"""Jobs over the log of messages the dashboards received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import results as RS
from postpulse.sources.tables import read_table


def _decoded(spark, data_dir) -> DataFrame:
    return RS.decode_updates(read_table(spark, data_dir, "board_updates"))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid received messages decoded into the chart's string arrays."""
    return RS.chart_series(_decoded(spark, data_dir))


def update_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable or inconsistent received messages with the first problem."""
    return RS.update_message_audit(_decoded(spark, data_dir))


def counter_message_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's sentiment percentages from each received counter message."""
    return RS.counter_message_shares(_decoded(spark, data_dir))


def dashboard_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dashboard shows: the newest valid message per route."""
    return RS.dashboard_latest_state(_decoded(spark, data_dir))


def dashboard_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dashboard showed at any past moment, as periods of unchanged display."""
    return RS.dashboard_state_history(_decoded(spark, data_dir))
