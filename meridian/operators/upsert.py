"""Keyed merge into a versioned table: insert new keys, replace known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.versioned import publish_parquet, read_latest_parquet


def merge_by_key(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """``current`` with every row whose key occurs in ``incoming`` replaced by the incoming record.

    Rows of ``incoming`` that share a key are copies of one record; one is kept.
    Both sides are shuffled on the key once, for the anti join.
    """
    fresh = incoming.dropDuplicates([key])
    if current is None:
        return fresh
    kept = current.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def upsert(spark: SparkSession, table_root: str, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` into the table at ``table_root`` and publish the result as its newest version.

    Merging the same input again publishes an identical table, and merging a
    split of the input batch by batch gives the same table as merging it whole.
    """
    current = read_latest_parquet(spark, table_root, incoming.schema)
    merged = merge_by_key(current, incoming, key)
    path = publish_parquet(merged, table_root)
    return spark.read.schema(incoming.schema).parquet(path)
