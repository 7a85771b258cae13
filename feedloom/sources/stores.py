"""Writers and readers for the stored Silver and Gold tables.

Silver is appended, partitioned by ``processing_date``; Gold tables are
replaced whole on each write, partitioned by their hour or day bucket.  The
format is Parquet by default; ``delta`` can be chosen where the Delta Lake
package is installed on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.schemas import SILVER_STORED_COLUMNS, SILVER_STORED_SCHEMA

SILVER_PARTITION = "processing_date"


def append_silver(df: DataFrame, path: str, fmt: str = "parquet", merge_schema: bool = False) -> None:
    """Append rows to the Silver table at ``path``, partitioned by processing_date.

    Only the stored columns are written unless ``merge_schema`` is set, in
    which case extra columns are kept and become part of the table schema.
    """
    cols = df.columns if merge_schema else SILVER_STORED_COLUMNS
    writer = df.select(*cols).write.format(fmt).mode("append").partitionBy(SILVER_PARTITION)
    if merge_schema and fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read the whole Silver table: every partition and every appended copy.

    With ``merge_schema`` the schemas of all files are merged, so columns added
    by later appends read as NULL in older rows.
    """
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    else:
        reader = reader.schema(SILVER_STORED_SCHEMA)
    return reader.load(path)


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.format(fmt).mode("errorifexists").partitionBy(*partition_by).save(path)


def insert_by_name(df: DataFrame, path: str, schema: T.StructType, partition_by: list[str], fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` matching columns by name.

    Columns of ``schema`` that ``df`` lacks are written as NULL; the order of
    ``df``'s columns does not matter.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    df.select(*cols).write.format(fmt).mode("append").partitionBy(*partition_by).save(path)


def overwrite_gold(df: DataFrame, path: str, bucket: str, fmt: str = "parquet") -> None:
    """Replace the whole Gold table at ``path``, partitioned by its time ``bucket``.

    Rows are hash-partitioned by the bucket first, so each bucket is written by
    one task into one file instead of one small file per task.  The number of
    write tasks is the session's shuffle partition count, stated explicitly so
    that adaptive execution does not merge the writers into a single task.
    Overwrite is static: partitions missing from the new content are removed
    too.  A rebuild replaces the whole table anyway, so task output is moved
    into place as each task commits (file committer algorithm 2) instead of
    in one serial pass over every bucket folder at job commit.  A day holds a row
    per author, so days are rebalanced instead: Spark splits a large one over
    several tasks and files.
    """
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = df.hint("rebalance", bucket) if bucket == "day" else df.repartition(writers, bucket)
    (
        spread
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy(bucket)
        .save(path)
    )


def read_gold(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a Gold table with its known schema and column order; the bucket folder names give the bucket column."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())
