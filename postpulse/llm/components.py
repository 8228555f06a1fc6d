"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import written


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node of its component.

    Links are held as (a, b) with a > b. Each round replaces b by b's own
    smallest neighbour, then links all smaller neighbours of a to the smallest
    of them. Both steps keep components whole and turn them into stars in a few
    rounds; nothing but a count and a checksum reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.filter("a != b").distinct(), name)
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
        smallest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        raised = links.join(smallest, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        own = raised.groupBy("a").agg(F.min("b").alias("least"))
        joined = raised.join(own, "a")
        links = written(joined.select("a", F.col("least").alias("b"))
                        .union(joined.filter("b != least").select("b", "least")).distinct(), name)
