"""How many rides are under way at once, from running sums of starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.timecols import clock_time, floor_div
from meridian.runtime import cut_lineage

HOUR_S = 3600


def peak_rides_by_hour(projected: DataFrame) -> DataFrame:
    """``hour_start, peak_rides, peak_time``: for each clock hour with a ride, the most rides in any one second, and the first such second.

    ``projected`` has ``trip_id``, ``pickup_s`` and ``dropoff_s``; rows that share a
    ``trip_id`` are one ride.  A ride counts from its pickup up to, not including,
    its dropoff.  Starts and ends are summed per second and hour first, so a task
    sorts at most the seconds of an hour, and one small task the hours.
    """
    rides = projected.select("trip_id", "pickup_s", "dropoff_s").dropDuplicates(["trip_id"]).where("pickup_s < dropoff_s")
    ends = F.explode(F.array(F.struct(F.col("pickup_s").alias("s"), F.lit(1).alias("n")), F.struct(F.col("dropoff_s").alias("s"), F.lit(-1).alias("n"))))
    changes = rides.select(ends.alias("e")).groupBy("e.s").agg(F.sum("e.n").alias("n"))
    changes = cut_lineage(changes.withColumn("hour", floor_div(F.col("s"), HOUR_S)))

    # rides under way when an hour begins, also for hours in which none starts or ends
    by_hour = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("n").alias("n"))
    hours = hours.select("hour", F.sum("n").over(by_hour).alias("after"), F.coalesce(F.lead("hour").over(by_hour), F.col("hour") + 1).alias("next"))
    begun = hours.where("after > 0").select(F.explode(F.sequence(F.col("hour") + 1, F.col("next"))).alias("hour"), F.col("after").alias("n"))
    begun = begun.select((F.col("hour") * HOUR_S).alias("s"), "n", "hour")

    # rows of one second are peers of the window, so both count from that second on
    under_way = F.sum("n").over(Window.partitionBy("hour").orderBy("s"))
    peak = changes.unionByName(begun).withColumn("rides", under_way).groupBy("hour").agg(F.max(F.struct("rides", (-F.col("s")).alias("before"))).alias("peak"))
    peak = peak.select("hour", F.col("peak.rides").alias("rides"), (-F.col("peak.before")).alias("s")).where("rides > 0")
    return peak.select(clock_time(F.col("hour") * HOUR_S).alias("hour_start"), F.col("rides").alias("peak_rides"), clock_time(F.col("s")).alias("peak_time"))
