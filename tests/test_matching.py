"""Round trips against matching the pairs one by one."""

import random

import pytest

from meridian.operators.matching import greedy_matching
from meridian.plans import trip_queries as tq


def one_by_one(pairs):
    used, kept = set(), set()
    for gap, to, back in sorted(set(pairs)):
        if to != back and not {to, back} & used:
            used |= {to, back}
            kept.add((to, back, gap))
    return kept


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_round_trips_equal_matching_one_by_one(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    first = {}
    for r in tq.trip_projection_query(spark, base).collect():
        first.setdefault(r.trip_id, (r.pickup_s, r.dropoff_s))
    pairs = [(first[b][0] - first[a][1], a, b) for a, b in tq.return_trips_distinct_query(spark, base).collect()]
    got = [tuple(r) for r in tq.round_trip_matching_query(spark, base).collect()]
    assert pairs and len(got) == len(set(got)) and set(got) == one_by_one(pairs)


def test_matching_with_ties_loops_and_long_chains(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(6), rng.randrange(40), rng.randrange(40)) for _ in range(400)]
    pairs += [(i, 100 + i, 101 + i) for i in range(12)] + [(1, 200, 201), (1, 201, 200), (0, 300, 300)]
    rows = spark.createDataFrame(pairs, "gap_s long, to_trip_id long, back_trip_id long")
    assert {tuple(r) for r in greedy_matching(rows, "to_trip_id", "back_trip_id", "gap_s").collect()} == one_by_one(pairs)
