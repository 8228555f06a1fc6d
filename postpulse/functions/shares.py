"""Percentages as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` in double precision, truncated toward zero; 0 when total is 0.

    The order matters: 29 of 100 is 28.999... and gives 28.
    """
    ratio = part.cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total > 0, F.when(ratio >= 0, F.floor(ratio)).otherwise(F.ceil(ratio))) \
        .otherwise(F.lit(0)).try_cast("int")
