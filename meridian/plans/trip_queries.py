"""Return-trip jobs over the ``taxi_trips`` table of a dataset folder.

Each job takes ``(spark, base_dir)`` and reads only the columns it needs.  The
``*_SQL`` constants state the same results in plain SQL over a table named
``taxi_trips``, without any grid, so they check that the grid loses no pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.timecols import EIGHT_HOURS_S
from meridian.operators import trip_joins as tj
from meridian.operators import trips as tr
from meridian.operators.matching import round_trips
from meridian.operators.traffic import peak_rides_by_hour
from meridian.sources.tables import read_table

RADIUS_M = 100.0

_PROJECTED_INPUT = [
    "trip_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def _trips(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips", columns)


def _projected(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.project_trips(tr.valid_trips(_trips(spark, base_dir, _PROJECTED_INPUT)))


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    projected = _projected(spark, base_dir)
    widths = tr.grid_cell_size(projected, RADIUS_M)
    return tr.with_time_buckets(tr.with_grid_cells(projected, widths))


def valid_trips_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.valid_trips(_trips(spark, base_dir, tr.TRIP_COLUMNS))


def trip_validation_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.validation_report(_trips(spark, base_dir, tr.COORDINATES))


def trip_projection_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _projected(spark, base_dir)


def haversine_distance_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.with_distance(_projected(spark, base_dir)).select("trip_id", "metres")


def grid_cell_size_query(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = tr.valid_trips(_trips(spark, base_dir, tr.COORDINATES))
    return tr.grid_cell_size(valid, RADIUS_M)


def geo_grid_cells_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cells(spark, base_dir).select(
        "trip_id", "pickup_lat_cell", "pickup_lon_cell", "dropoff_lat_cell", "dropoff_lon_cell"
    )


def time_buckets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.with_time_buckets(_projected(spark, base_dir)).select("trip_id", "pickup_bucket", "dropoff_bucket")


def neighbor_cells_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.expand_neighbors(_cells(spark, base_dir))


def cell_candidates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.cell_candidates(_cells(spark, base_dir))


def cell_trip_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.cell_trip_counts(_cells(spark, base_dir))


def time_band_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.following_counts(_projected(spark, base_dir), EIGHT_HOURS_S)


def bbox_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    projected = _projected(spark, base_dir)
    return tj.bbox_join(projected, tr.grid_cell_size(projected, RADIUS_M))


def radius_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.radius_join(_projected(spark, base_dir), RADIUS_M)


def return_trips_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_trips(_projected(spark, base_dir), RADIUS_M)


def peak_rides_by_hour_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest number of rides under way at once in each hour, whatever their coordinates."""
    return peak_rides_by_hour(tr.project_trips(_trips(spark, base_dir, _PROJECTED_INPUT)))


def round_trip_matching_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real round trips: each ride is matched with at most one ride back, shortest wait first."""
    return round_trips(_projected(spark, base_dir), RADIUS_M)


def return_trip_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_trip_count(_projected(spark, base_dir), RADIUS_M)


def return_trip_count_by_radius_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_trip_count_by_radius(_projected(spark, base_dir), (50.0, 100.0, 200.0))


def return_trips_distinct_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_trips_distinct(_projected(spark, base_dir), RADIUS_M)


def trip_return_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.trip_return_summary(_projected(spark, base_dir), RADIUS_M)


def return_trips_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_trips_daily(_projected(spark, base_dir), RADIUS_M)


def return_trips_between_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides of vendor 1 that are followed within 8 hours by a ride back of vendor 2."""
    trips = tr.valid_trips(read_table(spark, base_dir, "taxi_trips"))
    one, two = (tr.project_trips(trips.where(F.col("VendorID") == v)) for v in ("1", "2"))
    return tj.return_trips(one, RADIUS_M, returns=two)


def return_trip_share_by_hour_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.return_share_by_hour(_projected(spark, base_dir), RADIUS_M)


def approx_return_trip_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tj.approx_return_trip_count(_projected(spark, base_dir), RADIUS_M)


# Plain-SQL statements of the same results ------------------------------------------------

_VALID = """
  pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
  AND pickup_longitude <> 0 AND pickup_latitude <> 0
  AND dropoff_longitude <> 0 AND dropoff_latitude <> 0"""

_PROJECTED_CTE = f"""
v AS (
  SELECT trip_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
         CAST(floor(epoch_us(tpep_pickup_datetime) / 1000000.0) AS BIGINT) AS pickup_s,
         CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) AS BIGINT) AS dropoff_s,
         abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180
           AND abs(dropoff_latitude) <= 90 AND abs(dropoff_longitude) <= 180 AS ok
  FROM taxi_trips WHERE {_VALID})"""


def _dist(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * 6371000 * asin(least(1, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


_THERE = _dist("a.dropoff_latitude", "a.dropoff_longitude", "b.pickup_latitude", "b.pickup_longitude")
_BACK = _dist("b.dropoff_latitude", "b.dropoff_longitude", "a.pickup_latitude", "a.pickup_longitude")

# Implied by a distance under 200 m: latitudes differ by less than 0.0018 degrees.
_NEAR_LAT = """b.pickup_latitude BETWEEN a.dropoff_latitude - 0.002 AND a.dropoff_latitude + 0.002"""

_PAIRS_100 = f"""
pairs AS (
  SELECT a.trip_id AS to_trip_id, b.trip_id AS back_trip_id, a.dropoff_s AS a_ds, b.pickup_s AS b_ps
  FROM v a JOIN v b ON a.dropoff_s < b.pickup_s AND b.pickup_s < a.dropoff_s + 28800
  WHERE a.ok AND b.ok AND {_THERE} < 100 AND {_BACK} < 100)"""

VALID_TRIPS_SQL = f"SELECT * FROM taxi_trips WHERE {_VALID}"

TRIP_VALIDATION_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE pickup_longitude = 0 OR pickup_latitude = 0 OR dropoff_longitude = 0 OR dropoff_latitude = 0) AS n_zero,
       count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL) AS n_null,
       count(*) FILTER (WHERE pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0) AS n_valid
FROM taxi_trips
"""

TRIP_PROJECTION_SQL = f"""
WITH {_PROJECTED_CTE}
SELECT trip_id, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, pickup_s, dropoff_s FROM v
"""

HAVERSINE_DISTANCE_SQL = f"""
WITH {_PROJECTED_CTE}
SELECT trip_id, {_dist("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")} AS metres FROM v
"""

_WIDTHS_CTE = """
w AS (
  SELECT max(abs(pickup_latitude)) + 0.01 AS max_lat,
         360 * 100 / (2 * pi() * 6371000) AS w_lat,
         (360 * 100 / (2 * pi() * 6371000)) / cos(radians(max(abs(pickup_latitude)) + 0.01)) AS w_lon
  FROM v WHERE pickup_latitude BETWEEN -90 AND 90
  HAVING count(*) > 0)"""

GRID_CELL_SIZE_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}
SELECT max_lat, w_lat, w_lon FROM w
"""

_CELLS_CTE = """
c AS (
  SELECT v.*,
         CAST(floor(pickup_latitude * (1 / w_lat)) AS BIGINT) AS pickup_lat_cell,
         CAST(floor(pickup_longitude * (1 / w_lon)) AS BIGINT) AS pickup_lon_cell,
         CAST(floor(dropoff_latitude * (1 / w_lat)) AS BIGINT) AS dropoff_lat_cell,
         CAST(floor(dropoff_longitude * (1 / w_lon)) AS BIGINT) AS dropoff_lon_cell,
         CAST(floor(pickup_s / 28800) AS BIGINT) AS pickup_bucket,
         CAST(floor(dropoff_s / 28800) AS BIGINT) AS dropoff_bucket
  FROM v CROSS JOIN w)"""

GEO_GRID_CELLS_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}, {_CELLS_CTE}
SELECT trip_id, pickup_lat_cell, pickup_lon_cell, dropoff_lat_cell, dropoff_lon_cell FROM c
"""

TIME_BUCKETS_SQL = f"""
WITH {_PROJECTED_CTE}
SELECT trip_id, CAST(floor(pickup_s / 28800) AS BIGINT) AS pickup_bucket,
       CAST(floor(dropoff_s / 28800) AS BIGINT) AS dropoff_bucket FROM v
"""

NEIGHBOR_CELLS_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}, {_CELLS_CTE}
SELECT trip_id, pickup_lat_cell + i AS lat_cell, pickup_lon_cell + j AS lon_cell, pickup_bucket - k AS time_cell
FROM c, (VALUES (-1), (0), (1)) AS di(i), (VALUES (-1), (0), (1)) AS dj(j), (VALUES (0), (1)) AS dk(k)
"""

CELL_CANDIDATES_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}, {_CELLS_CTE}
SELECT a.trip_id AS to_trip_id, b.trip_id AS back_trip_id
FROM c a JOIN c b
  ON b.pickup_bucket - a.dropoff_bucket BETWEEN 0 AND 1
 AND b.pickup_lat_cell BETWEEN a.dropoff_lat_cell - 1 AND a.dropoff_lat_cell + 1
 AND abs(a.dropoff_lon_cell - b.pickup_lon_cell) <= 1
"""

CELL_TRIP_COUNTS_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}, {_CELLS_CTE}
SELECT pickup_bucket AS time_cell, pickup_lat_cell AS lat_cell, pickup_lon_cell AS lon_cell, count(*) AS n_trips
FROM c GROUP BY ALL
"""

TIME_BAND_JOIN_SQL = f"""
WITH {_PROJECTED_CTE}, r AS (SELECT row_number() OVER () AS rid, * FROM v)
SELECT a.trip_id, count(b.trip_id) AS n_following
FROM r a LEFT JOIN v b ON a.dropoff_s < b.pickup_s AND b.pickup_s < a.dropoff_s + 28800
GROUP BY a.rid, a.trip_id
"""

BBOX_JOIN_SQL = f"""
WITH {_PROJECTED_CTE}, {_WIDTHS_CTE}
SELECT a.trip_id AS to_trip_id, b.trip_id AS back_trip_id
FROM v a CROSS JOIN w JOIN v b
  ON b.pickup_latitude > a.dropoff_latitude - w.w_lat AND b.pickup_latitude < a.dropoff_latitude + w.w_lat
WHERE a.ok AND b.ok
  AND abs(a.dropoff_longitude - b.pickup_longitude) < w.w_lon
  AND abs(b.dropoff_latitude - a.pickup_latitude) < w.w_lat
  AND abs(b.dropoff_longitude - a.pickup_longitude) < w.w_lon
"""

RADIUS_JOIN_SQL = f"""
WITH {_PROJECTED_CTE}
SELECT a.trip_id AS to_trip_id, b.trip_id AS back_trip_id
FROM v a JOIN v b ON {_NEAR_LAT}
WHERE a.ok AND b.ok AND {_THERE} < 100 AND {_BACK} < 100
"""

RETURN_TRIPS_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100}
SELECT to_trip_id, back_trip_id FROM pairs
"""

RETURN_TRIP_COUNT_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100}
SELECT count(*) AS n_pairs FROM pairs
"""

RETURN_TRIP_COUNT_BY_RADIUS_SQL = f"""
WITH {_PROJECTED_CTE},
d AS (
  SELECT greatest({_THERE}, {_BACK}) AS far
  FROM v a JOIN v b ON a.dropoff_s < b.pickup_s AND b.pickup_s < a.dropoff_s + 28800
  WHERE a.ok AND b.ok AND {_NEAR_LAT})
SELECT radius_m, (SELECT count(*) FROM d WHERE far < radius_m) AS n_pairs
FROM (VALUES (50), (100), (200)) AS r(radius_m)
"""

RETURN_TRIPS_DISTINCT_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100}
SELECT DISTINCT to_trip_id, back_trip_id FROM pairs
"""

TRIP_RETURN_SUMMARY_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100},
dp AS (SELECT DISTINCT to_trip_id, back_trip_id, a_ds, b_ps FROM pairs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY to_trip_id ORDER BY b_ps, back_trip_id) AS rn,
         count(*) OVER (PARTITION BY to_trip_id) AS n_returns
  FROM dp)
SELECT to_trip_id, n_returns, back_trip_id AS first_back_trip_id, b_ps - a_ds AS first_gap_s
FROM ranked WHERE rn = 1
"""

RETURN_TRIPS_DAILY_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100}
SELECT CAST(make_timestamp(a_ds * 1000000) AS DATE) AS day, count(*) AS n_pairs FROM pairs GROUP BY 1
"""

RETURN_TRIPS_JOB_SQL = f"""
WITH {_PROJECTED_CTE}, {_PAIRS_100}
SELECT CAST(100 AS BIGINT) AS radius_m, count(*) AS n_pairs FROM pairs
"""

PEAK_RIDES_BY_HOUR_SQL = """
WITH ride AS (
  SELECT DISTINCT trip_id, date_trunc('second', tpep_pickup_datetime) AS p, date_trunc('second', tpep_dropoff_datetime) AS d FROM taxi_trips),
moment AS (
  SELECT DISTINCT p AS t FROM ride WHERE p < d
  UNION SELECT unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) FROM ride WHERE p < d),
busy AS (SELECT t, count(*) AS n FROM moment JOIN ride ON p <= t AND t < d GROUP BY t)
SELECT date_trunc('hour', t) AS hour_start, max(n) AS peak_rides, arg_max(t, (n, -epoch(t))) AS peak_time
FROM busy GROUP BY 1
"""
