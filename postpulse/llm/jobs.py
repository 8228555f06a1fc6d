"""Jobs on the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` of a data folder.

Each takes (spark, data_dir), works on the whole table and returns a compact
description of what its operator made, such as counts, places and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import simhash, vectors
from postpulse.llm.exact import exact_groups, single_spaced
from postpulse.llm.html import extracted
from postpulse.llm.mixing import mixed, words
from postpulse.llm.packing import pack, token_pieces
from postpulse.llm.search import index_documents, search
from postpulse.llm.secrets import default_ranks, secret_spans
from postpulse.llm.shards import balanced_shards
from postpulse.llm.token_files import read_token_files, write_token_files
from postpulse.llm.tokens import default_tokenizer
from postpulse.llm.toxicity import fit_toxicity
from postpulse.llm.urls import judged
from postpulse.session import run_dir
from postpulse.sources.tables import read_table

#: Verdicts of the hosts and paths that the crawl distinguishes.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

SHARDS = 40
ROW_BYTES = 16  # that a row takes in a shard beside its text


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1024 tokens."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(documents: DataFrame, spare_memory: bool = False) -> DataFrame:
    pieces = token_pieces(documents, default_tokenizer(), spare_memory=spare_memory)
    named = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(named, ["doc_id", "piece", "start", "ids_crc32"])


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known form, and where each lies."""
    found = secret_spans(read_table(spark, data_dir, "documents"), default_ranks())
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("random"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label with cosine 0.98 or more."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    sized = read_table(spark, data_dir, "documents").select("doc_id", "source", words("text").alias("size"))
    return mixed(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (read_table(spark, data_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out fifth."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what they hold."""
    folder = run_dir(spark, "token-files")
    index = write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer())
    return read_token_files(index, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow each page's url."""
    return judged(read_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, white space apart."""
    text = single_spaced("text")
    rows = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    return exact_groups(rows, "doc_id", "text").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(index_documents(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, contiguous by id and nearly equal in bytes; another number of shards would move any row."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(rows, SHARDS, "size", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
