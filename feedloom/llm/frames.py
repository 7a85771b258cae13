"""What several corpus operators share: stored intermediate tables, gapless numbers and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and gives the planner real sizes to choose joins by.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, key: str, name: str, label: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``key`` (never null).

    A key may hold most rows: rows are numbered within (input partition, key)
    and shifted by the counts of earlier partitions, so no task sees a whole key.
    ``label`` names the stored intermediate table.
    """
    placed = stored(
        df.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), label
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part", key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    local = F.row_number().over(Window.partitionBy("_part", key).orderBy("_at")) - 1
    return (
        placed.withColumn("_local", local)
        .join(offsets, ["_part", key])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_part", "_at", "_before", "_local")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (``a``, ``b``): one row (``node``, ``component``) per node.

    ``component`` is the smallest node reachable. Alternates the large-star and
    small-star steps, which keep the number of edges from growing and need a
    logarithmic number of rounds; each round is stored in the shared folder.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
