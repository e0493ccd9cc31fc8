"""Ranks and running totals within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.runtime import cut_lineage


def with_running_totals(rows: DataFrame, group: str, order: list[Column], value: str) -> DataFrame:
    """``rows`` with ``rank`` (from 1), ``running``, the sum of ``value`` up to the row, and ``total``, that of its group.

    All rows are sorted once over many tasks.  A task then adds up its own part of a
    group; what lies before it comes from one row for each part, of which there are no
    more than tasks and groups together.
    """
    placed = rows.orderBy(group, *order).withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    placed = cut_lineage(placed)
    parts = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        group,
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum"),
        F.sum("_sum").over(whole).alias("total"),
    )
    here = Window.partitionBy(group, "_part").orderBy("_place")
    counted = placed.withColumn("_row", F.row_number().over(here)).withColumn("_run", F.sum(value).over(here))
    found = counted.join(parts, [group, "_part"])
    return found.select(*rows.columns, (F.col("_n") + F.col("_row")).alias("rank"), (F.col("_sum") + F.col("_run")).alias("running"), "total")
