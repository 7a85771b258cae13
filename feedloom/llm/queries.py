"""The corpus operators applied to the stored tables, with the parameters the corpus is built with."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontamination, embeddings, extraction, lm_scoring, packing, quality, repeats, search, sharding, simhash, warc
from feedloom.llm.frames import checkpoint_root
from feedloom.sources.tables import read_table

SHARDS = 24
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page as WARC and list the records read back, with repeated payloads stored once."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/pages-{uuid.uuid4().hex}"
    warc.register(spark)
    records = warc.archive_records(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
    records.write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)

    def page(column: str):
        return F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(.*)>', 1) as long)")

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1))
    return read.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        digest.otherwise(F.sha2(F.coalesce("payload", F.lit("").cast("binary")), 256)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shard and slot each document is stored in, and where it would go with one shard more."""
    placed = sharding.sharded(read_table(spark, data_dir, "documents"), "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to the conversations a model is tuned for than to the corpus as a whole."""
    docs, turns = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "conversations")
    return lm_scoring.cross_entropy_difference(docs, turns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that earlier documents have."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return repeats.without_repeats(docs, length=50).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by nearly equal SimHash fingerprints."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, max_distance=2)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.contamination(docs, items, window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_definition(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.packed(pieces, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extracted(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of at least 0.93."""
    found = embeddings.linked_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)
    return found.withColumnRenamed("component", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth embedding."""
    return search.top_scores(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
