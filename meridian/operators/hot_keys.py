"""Inner joins in which a key with a large share of the rows is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this part of a side's rows, so no more than this many keys are.
SHARES = 1000
#: Keys of fewer rows are never split.
LEAST_ROWS = 1000
PARTS = ["_left_part", "_right_part"]


def _counted(side: DataFrame, keys: list[str], part: str, shares: int, least: int) -> DataFrame:
    """The hot keys of one side, and into how many parts each is split."""
    size = max(least, side.count() // shares)
    return side.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > size).select(*keys, F.ceil(F.col("n") / size).cast("int").alias(part))


def split_sides(left: DataFrame, right: DataFrame, keys: list[str], shares: int = SHARES, least: int = LEAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides with two more columns, ``PARTS``, to join on together with ``keys``.

    The rows of a hot key are dealt over parts by a hash of their values, the same
    when a task is repeated, and each part is copied to every part of the other side,
    so that any two rows of a key still meet exactly once.  At most ``shares`` keys a
    side are hot at any size of the data, which bounds the table that all tasks get.
    """
    hot = F.broadcast(_counted(left, keys, PARTS[0], shares, least).join(_counted(right, keys, PARTS[1], shares, least), keys, "full"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        parted = side.join(hot, keys, "left").withColumn(own, F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1))).cast("int"))
        return parted.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))

    return dealt(left, *PARTS), dealt(right, *reversed(PARTS))


def split_join(left: DataFrame, right: DataFrame, keys: list[str], shares: int = SHARES, least: int = LEAST_ROWS) -> DataFrame:
    """``left.join(right, keys)`` with hot keys split by their measured counts.

    Both sides grow with the data.  Left to its size estimate, Spark may take one for
    small and gather it on its driver, so the join is asked to sort and merge.
    """
    a, b = split_sides(left, right, keys, shares, least)
    return a.join(b.hint("merge"), keys + PARTS).drop(*PARTS)
