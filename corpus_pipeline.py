"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of ``docs``. Stages are written as Parquet and read
again, so each runs once and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import simhash
from postpulse.llm.exact import exact_groups, single_spaced
from postpulse.llm.jobs import packed
from postpulse.llm.mixing import mixed, repeated, words
from postpulse.llm.tables import small_batches, written
from postpulse.llm.toxicity import fit_toxicity
from postpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, doesn't reject."""
    return docs.filter(fit_toxicity(docs, read_table(spark, data_dir, "labels")).score("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of the documents whose texts are equal, white space apart."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", single_spaced("text").alias("text"))
    return exact_groups(rows, "doc_id", "text").filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie close together, whatever ids they have."""
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of their sources by weight takes them."""
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", words("text").alias("size"))
    return repeated(mixed(sized)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packed(docs, spare_memory=True)  # workers of earlier stages are still there


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
