"""Toxicity of texts by two Kneser-Ney character models, one of toxic and one of ordinary texts.

Both models predict a letter from the three before it. Where a class has seen
little, its probability leans on counts that both share and that come from the
whole corpus, so rare words say little and only letters that toxic texts favour
raise the score. The score is the difference of the two log-likelihoods per
letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import written
from postpulse.llm.worker_memory import give_back, kept_alone

ORDER = 4
DISCOUNT = 0.75
LETTER_BITS = 10
SLOTS = 1 << 20  # of the table that is sent to every task
BLOCK_LETTERS = 1_000_000
SCORED_LETTERS = 200_000
MOST_LABELS = 100_000  # texts that the classes are learned from; their keys are sent to every task
#: Kinds of texts: half of the labelled ones to count for the scale, the other half, and all others.
ORDINARY, TOXIC, ORDINARY_SCALED, TOXIC_SCALED, UNLABELLED = range(5)


@kept_alone
def letters() -> np.ndarray:
    """A number from 1 to 1023 for each code point that is a letter, 0 for others."""
    codes = np.arange(0x110000)
    return np.where([chr(c).isalpha() for c in codes], np.maximum(codes & 1023, 1), 0).astype(np.int16)


def expressions(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` letters of the texts as numbers, and where each text's runs begin.

    Case is ignored, everything between words counts as one gap, and each text
    stands between gaps.
    """
    gap = " " * (ORDER - 1)
    joined = [gap + (t or "").lower() for t in texts]
    points = np.frombuffer("".join([*joined, gap]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters()[points]
    begins = np.cumsum([0, *map(len, joined)])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    for k in range(ORDER - 1):
        keep[begins + k] = True
    codes = codes[keep]
    runs = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
    for k in range(ORDER):
        runs <<= LETTER_BITS
        runs |= codes[k:k + len(runs)]
    return runs, np.r_[0, np.cumsum(keep)][begins[:-1]]


def blocks(texts: Iterable[str | None], most: int) -> Iterator[list]:
    """The texts in blocks of bounded length, or one long text alone."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > most:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text or "")
    if block:
        yield block


def count_expressions(texts: DataFrame) -> DataFrame:
    """(run, uses) of (text, kind) rows; ``uses`` holds how often the run occurs in texts of each kind."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = batch["text"], batch["kind"].to_numpy()
            for kind in np.unique(kinds):
                for block in blocks((texts[int(i)].as_py() for i in np.flatnonzero(kinds == kind)), BLOCK_LETTERS):
                    found = pa.array(expressions(block)[0]).value_counts()
                    yield pa.RecordBatch.from_arrays(
                        [found.field("values"), pa.array(np.full(len(found), kind, np.int32)), found.field("counts")],
                        ["run", "kind", "uses"])
        give_back()

    counted = texts.select("text", "kind").mapInArrow(count, "run long, kind int, uses long")
    return counted.groupBy("run").agg(F.array(*(
        F.sum(F.when(F.col("kind") == kind, F.col("uses")).otherwise(0)) for kind in range(5))).alias("uses"))


def slot(runs: np.ndarray) -> np.ndarray:
    """The place of each run in a table of ``SLOTS`` entries."""
    return ((runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def log_ratios(counts: DataFrame, ordinary: list[int], toxic: list[int]) -> np.ndarray:
    """For each slot, log P(toxic model) - log P(ordinary model) of the letter that ends the run.

    P(letter | context) = (max(n - D, 0) + D * kinds * shared) / all, where n
    and all count the class's uses after the context, kinds its different
    letters there, and ``shared`` is the part of all different runs, in any
    text, that end in this letter after the context without its first letter.
    ``ordinary`` and ``toxic`` are the kinds of texts that make up the classes.
    Runs that share a slot add their evidence by use.
    """
    of = lambda kinds: sum(F.element_at("uses", k + 1) for k in kinds)
    counts = counts.select("run", of(ordinary).alias("ordinary"), of(toxic).alias("toxic"))
    context = F.shiftright("run", LETTER_BITS)
    ending = F.col("run").bitwiseAND((1 << LETTER_BITS * (ORDER - 1)) - 1)
    runs = counts.withColumns({"context": context, "ending": ending})
    after = runs.groupBy("context").agg(*(f(c).alias(f"{c}_{name}") for c in ("ordinary", "toxic")
                                          for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
    ends = runs.groupBy("ending").agg(F.count("*").alias("begun"))
    shorter = F.shiftright("ending", LETTER_BITS)
    total = ends.groupBy(shorter.alias("shorter")).agg(F.sum("begun").alias("begun_all"))
    shared = ends.withColumn("shorter", shorter).join(total, "shorter").select(
        "ending", (F.col("begun") / F.col("begun_all")).alias("shared"))

    def probability(c: str) -> Column:
        seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col("shared")
        return F.when(F.col(f"{c}_all") > 0, seen / F.col(f"{c}_all")).otherwise(F.col("shared"))

    @F.pandas_udf("long")
    def place(runs: pd.Series) -> pd.Series:
        return pd.Series(slot(runs.to_numpy()))

    uses = F.col("ordinary") + F.col("toxic") + 1e-9
    ratio = F.log(probability("toxic") / probability("ordinary"))
    found = (runs.join(after, "context").join(shared, "ending").groupBy(place("run").alias("slot"))
             .agg((F.sum(ratio * uses) / F.sum(uses)).alias("ratio")).toArrow())
    table = np.zeros(SLOTS, np.float32)
    table[found["slot"].to_numpy()] = found["ratio"].to_numpy()
    return table


class ToxicityModel(NamedTuple):
    ratios: np.ndarray
    slope: float
    middle: float

    def difference(self, text: str) -> Column:
        """The difference of the log-likelihoods per letter; minus infinity for texts without letters."""
        ratios = self.ratios

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found = [np.empty(0)]
                for block in blocks(texts, SCORED_LETTERS):
                    runs, begins = expressions(block)
                    values = np.r_[ratios[slot(runs)].astype(np.float64), 0.0]
                    ends = np.r_[begins[1:], len(runs)]
                    mean = np.add.reduceat(values, begins) / np.maximum(ends - begins, 1)
                    found.append(np.where(ends - begins >= ORDER, mean, -np.inf))
                yield pd.Series(np.concatenate(found))
            give_back()

        return score(text)

    def score(self, text: str) -> Column:
        """From 0 to 1; at least 0.5 if the text is likelier toxic than not, 0 for texts without letters."""
        return F.nanvl(1 / (1 + F.exp(-self.slope * (self.difference(text) - self.middle))), F.lit(0.0))


def fit_logistic(values: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve through the shares of toxic texts at ``values``."""
    if not toxic.sum() or not ordinary.sum():
        return 1.0, float("-inf") if toxic.sum() else float("inf")
    scale = max(values.std(), 1e-9)
    x = np.c_[values / scale, np.ones(len(values))]
    n, weights = toxic + ordinary, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (toxic - n * p) - 1e-2 * weights)
        weights += np.clip(step, -5, 5)
    slope = max(weights[0], 1e-3)
    return slope / scale, -weights[1] / slope * scale


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", most_labels: int = MOST_LABELS) -> ToxicityModel:
    """Learn the classes from documents that ``labels`` marks with 0 or 1, the shared counts from all.

    Rows with other labels or null keys are passed over. Of more than
    ``most_labels`` labels, those with the smallest hashes of their keys are
    used. What a difference of the log-likelihoods means is learned on one half
    of the labelled texts from counts of the other half, as a model flatters
    texts that it has counted. The driver holds tables of fixed size. Without
    labels of both classes, every text gets the class there is, or 0.
    """
    marked = (labels.filter(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
              .agg(F.max(toxic).alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(most_labels))
    half = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2))
    kinds = F.broadcast(written(marked.select("key", (F.col("toxic") + 2 * half).cast("int").alias("kind")), "toxicity-labels"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = rows.join(kinds, "key", "left").withColumn("kind", F.coalesce("kind", F.lit(UNLABELLED)))
    counts = written(count_expressions(known), "toxicity-counts")
    first = ToxicityModel(log_ratios(counts, [ORDINARY], [TOXIC]), 1.0, 0.0)
    scored = rows.join(kinds.filter(F.col("kind").isin(ORDINARY_SCALED, TOXIC_SCALED)), "key").select(
        first.difference("text").alias("value"), (F.col("kind") == TOXIC_SCALED).cast("int").alias("toxic"))
    steps = scored.groupBy(F.round("value", 3).alias("value")).agg(
        F.sum("toxic").cast("double").alias("toxic"), F.count("*").cast("double").alias("all")).toPandas()
    steps = steps[steps["value"] > float("-inf")]  # Spark would run a filter before the sums, and so score each text twice
    slope, middle = fit_logistic(steps["value"].to_numpy(), steps["toxic"].to_numpy(),
                                 (steps["all"] - steps["toxic"]).to_numpy())
    return ToxicityModel(log_ratios(counts, [ORDINARY, ORDINARY_SCALED], [TOXIC, TOXIC_SCALED]), slope, middle)
