"""Row-level trip operators: validity, projection, distance, grid cells and time buckets.

A trip is valid when its four coordinates are non-null and non-zero; everything
else (out-of-range points, negative durations, refunds) is kept here and left to
the operators that care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.geo import floor_cell, haversine_m, lat_width_deg, lon_width_deg
from meridian.functions.timecols import EIGHT_HOURS_S, epoch_seconds, time_bucket

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# The 20 columns of a trip record: an id followed by the 19 meter fields.
TRIP_COLUMNS = [
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RatecodeID", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]


def coordinates_valid(prefix: str = "") -> Column:
    cond = F.lit(True)
    for c in COORDINATES:
        col = F.col(prefix + c)
        cond = cond & col.isNotNull() & (col != F.lit(0.0))
    return cond


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips whose four coordinates are all non-null and non-zero; all columns unchanged."""
    return trips.where(coordinates_valid())


def validation_report(trips: DataFrame) -> DataFrame:
    """One row: all rows, rows with a zero coordinate, rows with a null one, and valid rows."""
    any_zero = F.lit(False)
    any_null = F.lit(False)
    for c in COORDINATES:
        any_zero = any_zero | F.coalesce(F.col(c) == F.lit(0.0), F.lit(False))
        any_null = any_null | F.col(c).isNull()
    return trips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(any_zero, 1)).alias("n_zero"),
        F.count(F.when(any_null, 1)).alias("n_null"),
        F.count(F.when(~any_zero & ~any_null, 1)).alias("n_valid"),
    )


def project_trips(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``trip_id``, the four coordinates and whole-second ``pickup_s`` / ``dropoff_s``."""
    return valid.select(
        "trip_id",
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        epoch_seconds(F.col("tpep_pickup_datetime")).alias("pickup_s"),
        epoch_seconds(F.col("tpep_dropoff_datetime")).alias("dropoff_s"),
        *keep,
    )


def with_distance(df: DataFrame, name: str = "metres") -> DataFrame:
    """Adds the great-circle metres from pickup to dropoff."""
    return df.withColumn(
        name,
        haversine_m(F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")),
    )


def grid_cell_size(valid: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Grid widths sized from the data: one row, or none when no pickup latitude is in range.

    ``max_lat = max |pickup_latitude| + 0.01``, ``w_lat = 360 r / (2 pi R)`` and
    ``w_lon = w_lat / cos(max_lat)``, all in degrees.
    """
    if not radius_m > 0:
        raise ValueError(f"radius must be positive, got {radius_m}")
    lat = F.col("pickup_latitude")
    return (
        valid.where(lat.between(-90.0, 90.0))
        .agg(F.max(F.abs(lat)).alias("m"))
        .where(F.col("m").isNotNull())
        .select(
            (F.col("m") + F.lit(0.01)).alias("max_lat"),
            F.lit(lat_width_deg(radius_m)).alias("w_lat"),
            lon_width_deg(F.col("m") + F.lit(0.01), radius_m).alias("w_lon"),
        )
    )


def grid_widths(widths: DataFrame) -> tuple[float, float] | None:
    """``(w_lat, w_lon)`` of the one-row width table, read on the Spark driver; None when it is empty."""
    row = widths.first()
    return None if row is None else (float(row["w_lat"]), float(row["w_lon"]))


def with_grid_cells(df: DataFrame, widths: DataFrame) -> DataFrame:
    """Adds ``pickup_lat_cell``, ``pickup_lon_cell``, ``dropoff_lat_cell`` and ``dropoff_lon_cell``.

    The two widths become literals, so cells are plain column arithmetic with no
    join; with no widths (no pickup latitude in range) there are no rows.
    """
    w = grid_widths(widths)
    if w is None:
        return df.where(F.lit(False)).select(
            *df.columns, *[F.lit(None).cast("bigint").alias(c) for c in ("pickup_lat_cell", "pickup_lon_cell", "dropoff_lat_cell", "dropoff_lon_cell")]
        )
    inv_lat, inv_lon = F.lit(1.0 / w[0]), F.lit(1.0 / w[1])
    return df.select(
        *df.columns,
        floor_cell(F.col("pickup_latitude"), inv_lat).alias("pickup_lat_cell"),
        floor_cell(F.col("pickup_longitude"), inv_lon).alias("pickup_lon_cell"),
        floor_cell(F.col("dropoff_latitude"), inv_lat).alias("dropoff_lat_cell"),
        floor_cell(F.col("dropoff_longitude"), inv_lon).alias("dropoff_lon_cell"),
    )


def with_time_buckets(projected: DataFrame, window_s: int = EIGHT_HOURS_S) -> DataFrame:
    """Adds ``pickup_bucket`` and ``dropoff_bucket``, epoch-aligned buckets of ``window_s`` seconds."""
    return projected.withColumn("pickup_bucket", time_bucket(F.col("pickup_s"), window_s)).withColumn(
        "dropoff_bucket", time_bucket(F.col("dropoff_s"), window_s)
    )


def expand_neighbors(cells: DataFrame) -> DataFrame:
    """18 rows per trip: its pickup cell moved by -1..1 in each space axis, and its bucket and the one before."""
    offs = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return (
        cells.select(
            "trip_id",
            "pickup_lat_cell",
            "pickup_lon_cell",
            "pickup_bucket",
            F.explode(offs).alias("di"),
        )
        .select("*", F.explode(offs).alias("dj"))
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("dk"))
        .select(
            "trip_id",
            (F.col("pickup_lat_cell") + F.col("di")).alias("lat_cell"),
            (F.col("pickup_lon_cell") + F.col("dj")).alias("lon_cell"),
            (F.col("pickup_bucket") - F.col("dk")).alias("time_cell"),
        )
    )


def cell_trip_counts(cells: DataFrame) -> DataFrame:
    """Valid pickups per (8-hour bucket, grid cell)."""
    return cells.groupBy(
        F.col("pickup_bucket").alias("time_cell"),
        F.col("pickup_lat_cell").alias("lat_cell"),
        F.col("pickup_lon_cell").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))
