"""Mixing sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEEDS = 64
ADDED = ("source_size", "target", "copies")


def words(text: str) -> Column:
    """Number of runs of characters that are no ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; what is cut off goes to the others by weight."""
    found, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        for i in full or open_:
            found[i] = float(most * sizes[i] if full else weights[i] * unit)
            total -= found[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return found


def mixed(documents: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
          weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    Sources, in code point order with null last, take ``weights`` in turn and
    share ``share`` times all sizes. A source's rate is its target by its size:
    each row is taken floor(rate) times, and once more if a hash of its key
    falls below the rate's fraction. Of ``SEEDS`` seeds for that hash, each
    source uses the one whose draw comes nearest its target, so runs agree and
    small sources come near it too. Rows of size 0 are taken like the others.

    Columns that have the names of the new ones are replaced. The driver holds
    one row per source. ``documents`` is read three times.
    """
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns if c not in ADDED)).alias("row"),
                            F.col(key).alias("key"), F.col(source).alias("of"), F.col(size).alias("size"))
    found = rows.groupBy("of").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["of"] is None, r["of"] or ""))
    sizes = [r["size"] or 0 for r in found]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    rates = [(r["of"], n, goal, goal / n if n else 0.0) for r, n, goal in zip(found, sizes, goals)]
    schema = f"source {documents.schema[source].dataType.simpleString()}, source_size long, target double, rate double"

    def with_rates(sources: list[tuple], schema: str) -> DataFrame:
        named = documents.sparkSession.createDataFrame(sources, schema)
        return rows.join(F.broadcast(named), F.col("of").eqNullSafe(F.col("source")))

    def drawn(seed: Column) -> Column:
        """A number from 0 up to 1 by key and seed."""
        return F.pmod(F.xxhash64("key", seed), F.lit(1 << 30)) / float(1 << 30)

    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(drawn(F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(f"{seed}") for seed in range(SEEDS)]
    draws = {r["of"]: r for r in with_rates(rates, schema).groupBy("of").agg(*extra).collect()}

    def best(of: str | None, size: int, target: float, rate: float) -> int:
        return min(range(SEEDS), key=lambda seed: abs(int(rate) * size + draws[of][f"{seed}"] - target))

    seeded = with_rates([(*row, best(*row)) for row in rates], schema + ", seed int")
    taken = F.floor("rate") + F.when(drawn(F.col("seed")) < fraction, 1).otherwise(0)
    return seeded.select("row.*", "source_size", "target", taken.cast("int").alias("copies"))


def repeated(documents: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` says."""
    return documents.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copy")
