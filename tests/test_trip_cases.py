"""Return trips on made-up rides whose answer is known."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from meridian.functions.geo import RadiusGrid, haversine_m
from meridian.operators import trips as tr
from meridian.operators.components import connected

HERE, THERE = (40.75, -73.99), (40.80, -73.95)
START = datetime.datetime(2016, 3, 13, 1, 0)


def rides(spark, rows):
    """Each row: trip_id, seconds of pickup and dropoff after START, place of pickup and dropoff."""
    cells = [(i, START + datetime.timedelta(seconds=a), START + datetime.timedelta(seconds=b), *p, *q) for i, a, b, p, q in rows]
    names = "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    return tr.project_trips(spark.createDataFrame(cells, f"trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, {names}"))


def test_clock_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for name in ("UTC", "America/New_York"):  # the clock hour from 02:00 is missing in New York on this day
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.append(rides(spark, [(1, 5400, 9000, HERE, THERE)]).select("pickup_s", "dropoff_s").first())
        assert seen[0] == seen[1] == (1457836200, 1457839800)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


@pytest.mark.parametrize("fold", [1, 2, 4])
def test_close_points_meet_in_one_cell(spark, fold):
    rng = random.Random(fold)
    places = [(40.7, -74.0), (0.0, 180.0), (-89.9995, 10.0), (90.0, 0.0), (65.0, -180.0), (-33.0, 0.0)]
    near = lambda lat, lon: (max(-90.0, min(90.0, lat + rng.uniform(-0.004, 0.004))), (lon + rng.uniform(-0.004, 0.004) + 180) % 360 - 180)
    points = spark.createDataFrame([(i, *near(*places[i % len(places)])) for i in range(600)], "id long, lat double, lon double").cache()
    grid = RadiusGrid(100.0, fold)
    a = grid.with_neighbour_cells(points, "lat", "lon", "x", "y").select("x", "y", "id", "lat", "lon")
    b = grid.with_own_cell(points, "lat", "lon", "x", "y").select("x", "y", *[F.col(c).alias(f"b_{c}") for c in points.columns])
    close = haversine_m(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon")) < 100
    got = sorted(map(tuple, a.join(b, ["x", "y"]).where(close).select("id", "b_id").collect()))
    want = sorted(map(tuple, points.crossJoin(b.drop("x", "y")).where(close).select("id", "b_id").collect()))
    assert len(want) > 700 and got == want
