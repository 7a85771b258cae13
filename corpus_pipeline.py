"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (session, documents, folder of the
tables) and returns documents again, the last one the packed pieces. ``run`` applies
them to the stored documents and keeps every step's result in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import decontamination, packing, quality, repeats, simhash
from feedloom.llm.frames import stored
from feedloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, tokenizer_definition
from feedloom.sources.tables import read_table


#: So many row numbers are sent to every task; more are joined by a shuffle.
SENT_TO_ALL = 4_000_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; a null text is judged like an empty one."""
    rows = stored(quality.document_features(docs.select("doc_id", "text")), "text-features")
    model = quality.learned(rows, read_table(spark, data_dir, "labels"))
    return docs.where(quality.good_text(model, F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group with nearly equal fingerprints; null ids come last."""
    # ids may be null or repeat, so the rows are numbered
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "corpus-rows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("place")
    groups = simhash.near_duplicates(rows.select(place, "text"), key="place", words=3, max_distance=2)
    others = stored(groups.where("component.row <> place.row").select(F.col("place.row").alias(row)), "near-duplicates")
    others = F.broadcast(others) if others.count() <= SENT_TO_ALL else others
    return rows.join(others, row, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that one with a smaller id has; a null text becomes empty."""
    left = repeats.without_repeats(docs, length=50, whole_characters=True)
    text = F.col("kept").cast("string")
    return left.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no run of ten words with the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a null text is packed like an empty one."""
    pieces = packing.token_pieces(docs, tokenizer_definition(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.packed(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
