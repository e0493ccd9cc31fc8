"""Joins that split hot keys, core numbers and rides under way against plain versions."""

import collections
import random

import pytest
from pyspark.sql import functions as F
from meridian.operators.hot_keys import PARTS, split_join, split_sides
from meridian.operators.traffic import peak_rides_by_hour
from meridian.plans import trip_queries as tq
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows


def test_split_join_spreads_hot_keys_and_keeps_all_pairs(spark):
    rng = random.Random(5)
    key = lambda: rng.choice([None, 1, 1, 1, 2, 2, *range(3, 40)])
    left = spark.createDataFrame([(key(), i // 2) for i in range(900)], "k long, a long")
    right = spark.createDataFrame([(key(), i) for i in range(700)], "k long, b long")
    assert_same_rows(frame_rows(split_join(left, right, ["k"], shares=100, least=10)), frame_rows(left.join(right, "k")))
    for side in split_sides(left, right, ["k"], shares=100, least=10):
        assert side.groupBy("k", *PARTS).count().where("k is not null").agg(F.max("count")).first()[0] <= 30
    assert split_join(left.where("false"), right, ["k"]).count() == 0


def test_split_join_gathers_neither_side_on_the_driver(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        left, right = (spark.range(50).select((F.col("id") % 5).alias("k"), F.col("id").alias(c)) for c in ("a", "b"))
        plan = split_join(left, right, ["k"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line and PARTS[0] in line.split("Inner")[0]]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def peeled(credits):
    """Core numbers by taking away an actor of fewest co-actors at a time."""
    casts = collections.defaultdict(set)
    near = {a: set() for a, _ in credits if a is not None}
    for actor, movie in credits:
        if actor is not None and movie is not None:
            casts[movie].add(actor)
    for cast in casts.values():
        for actor in cast:
            near[actor] |= cast - {actor}
    by_size = collections.defaultdict(set)
    for a, others in near.items():
        by_size[len(others)].add(a)
    core, k, size = {}, 0, 0
    while len(core) < len(near):
        size = min(s for s in range(max(0, size - 1), len(near)) if by_size[s])
        k = max(k, size)
        actor = by_size[size].pop()
        core[actor] = k
        for other in near[actor]:
            by_size[len(near[other])].discard(other)
            near[other].discard(actor)
            by_size[len(near[other])].add(other)
    return core


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peak_rides_match_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = frame_rows(tq.peak_rides_by_hour_query(spark, base))
    assert got
    assert_same_rows(got, duckdb_rows(tq.PEAK_RIDES_BY_HOUR_SQL, base, ["taxi_trips"]))


def test_peak_of_a_ride_over_quiet_hours(spark):
    rides = [(1, 3599, 14401), (2, 7200, 7201), (2, 7200, 7201), (3, 50, 50), (4, 90, 20), (5, 14400, 14401)]
    got = peak_rides_by_hour(spark.createDataFrame(rides, "trip_id long, pickup_s long, dropoff_s long")).collect()
    at = lambda t: t.hour * 3600 + t.minute * 60 + t.second
    assert sorted((at(r.hour_start), r.peak_rides, at(r.peak_time)) for r in got) == [(0, 1, 3599), (3600, 1, 3600), (7200, 2, 7200), (10800, 1, 10800), (14400, 2, 14400)]
