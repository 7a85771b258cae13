"""The layer catalog: bronze, silver and gold namespaces with typed tables, so layers resolve by qualified name.

Raw layers are registered as external tables over their stored files (the
catalog never copies or deletes them); Gold tables are registered over the
folders a Gold rebuild wrote.  Listing the catalog reports each table with its
row count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import jobs
from feedloom.operators import cleaning
from feedloom.session import configure, work_dir
from feedloom.sources import tables

LAYERS = ("bronze", "silver", "gold")


def create_layer_catalog(
    spark: SparkSession,
    raw_tables: dict[str, tuple[str, str]],
    gold_tables: dict[str, str] | None = None,
    prefix: str = "",
) -> list[str]:
    """Create the three namespaces and register tables in them if missing.

    ``raw_tables`` maps a qualified name such as ``silver.tweets`` to (path,
    format); ``gold_tables`` maps Gold table names to their Parquet folders.
    Every database name starts with ``prefix``. Existing tables are left as
    they are. Returns the qualified names.
    """
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer}")
    names = []
    for name, (path, fmt) in ((prefix + n, t) for n, t in raw_tables.items()):
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=path, source=fmt)
        names.append(name)
    for name, path in (gold_tables or {}).items():
        qualified = f"{prefix}gold.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=path, source="parquet")
            spark.sql(f"MSCK REPAIR TABLE {qualified}")
        names.append(qualified)
    return names


def list_layer_tables(spark: SparkSession, names: list[str], prefix: str = "") -> DataFrame:
    """Layer, table and row count of each registered table, counted through SQL."""
    parts = [
        f"SELECT '{n.split('.')[0].removeprefix(prefix)}' AS namespace, '{n.split('.')[1]}' AS table_name, count(*) AS row_count FROM {n}"
        for n in names
    ]
    return spark.sql(" UNION ALL ".join(parts))


def layer_catalog(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Register the raw layers and a fresh Gold rebuild in the catalog and list every table with its rows.

    The databases are ``prefix`` plus bronze, silver and gold; without a prefix
    a new one is made up, so that no table of anyone else is shown or touched.
    """
    prefix = f"feed_{uuid.uuid4().hex[:8]}_" if prefix is None else prefix
    configure(spark)
    raw = {
        "bronze.messages": (tables.table_path(data_dir, tables.TOPIC_TABLE), "parquet"),
        "bronze.objects": (tables.table_path(data_dir, tables.BRONZE_TABLE), "parquet"),
        "silver.tweets": (tables.table_path(data_dir, tables.SILVER_TABLE), "parquet"),
    }
    root = work_dir(spark, "catalog-gold")
    written = jobs.refresh_gold(cleaning.silver_posts(tables.silver_tweets(spark, data_dir)), root)
    names = create_layer_catalog(spark, raw, {n: w.path for n, w in written.items()}, prefix)
    return list_layer_tables(spark, names, prefix)
