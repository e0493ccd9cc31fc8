"""Round trips: rides matched with rides back so that no ride is used twice, by greedy matching over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.timecols import EIGHT_HOURS_S
from meridian.operators.trip_joins import return_pairs
from meridian.runtime import cut_lineage


def greedy_matching(pairs: DataFrame, left: str, right: str, order: str) -> DataFrame:
    """Those of ``pairs`` that are kept when all are taken in ascending ``order, left, right`` and no id may be used twice.

    ``left`` and ``right`` hold ids of one kind, so an id counts as used in either
    role.  A pair that comes first for both of its ids is kept whatever happens
    elsewhere, so each round keeps all such pairs at once and drops the pairs that their ids
    were in.  The first pair left is always one of them, so the rounds end.  Pairs
    with the same id twice are skipped, and repeated pairs count once.
    """
    pair = F.struct(order, left, right)
    open_pairs = cut_lineage(pairs.where(F.col(left) != F.col(right)).select(order, left, right).distinct())
    kept = open_pairs.limit(0)
    while not open_pairs.isEmpty():
        best = open_pairs.select(F.explode(F.array(left, right)).alias("id"), pair.alias("pair")).groupBy("id").agg(F.min("pair").alias("pair"))
        both = cut_lineage(best.groupBy("pair").agg(F.count("*").alias("n")).where("n = 2").select("pair.*"))
        used = both.select(F.explode(F.array(left, right)).alias("used"))
        for end in (left, right):
            open_pairs = open_pairs.join(used, F.col(end) == F.col("used"), "left_anti")
        open_pairs, kept = cut_lineage(open_pairs), kept.union(both)
    return kept.select(left, right, order)


def round_trips(projected: DataFrame, radius_m: float = 100.0, window_s: int = EIGHT_HOURS_S) -> DataFrame:
    """``to_trip_id, back_trip_id, gap_s``: rides matched with rides back, shortest wait first, each ride used once.

    Rows that share a ``trip_id`` are copies of one ride.
    """
    pairs = return_pairs(projected, radius_m, window_s)
    named = pairs.select(F.col("a_trip_id").alias("to_trip_id"), F.col("b_trip_id").alias("back_trip_id"), (F.col("b_pickup_s") - F.col("a_dropoff_s")).alias("gap_s"))
    return greedy_matching(named, "to_trip_id", "back_trip_id", "gap_s")
