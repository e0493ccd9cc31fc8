"""Column expressions for points on a sphere: great-circle distance and search-grid cells.

All functions return Spark ``Column`` expressions, so they compile into the
generated code of the surrounding stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used by every distance in this package.
EARTH_RADIUS_M = 6371000.0

# Relative widening of index cells so that rounding at a cell edge never loses a pair.
CELL_SLACK = 1e-9


def _clamp_unit(x: Column) -> Column:
    """min(1, x), keeping NULL as NULL (``least`` would skip it)."""
    return F.when(x > F.lit(1.0), F.lit(1.0)).otherwise(x)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle metres between two points given in degrees.

    ``2R * asin(min(1, sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))))``.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(_clamp_unit(F.sqrt(h)))


def in_range(lat: Column, lon: Column) -> Column:
    """True for a latitude in [-90, 90] and a longitude in [-180, 180]."""
    return (F.abs(lat) <= F.lit(90.0)) & (F.abs(lon) <= F.lit(180.0))


def lat_width_deg(radius_m: float) -> float:
    """Degrees of latitude spanned by ``radius_m`` along a meridian: ``360 r / (2 pi R)``."""
    return 360.0 * radius_m / (2.0 * math.pi * EARTH_RADIUS_M)


def lon_width_deg(max_lat: Column, radius_m: float) -> Column:
    """Longitude cell width used by the data-sized grid: ``w_lat / cos(max_lat)``."""
    return F.lit(lat_width_deg(radius_m)) / F.cos(F.radians(max_lat))


def floor_cell(value: Column, inverse_width: Column) -> Column:
    """Cell number ``floor(value * (1 / width))``; rounds toward minus infinity."""
    return F.floor(value * inverse_width).cast("bigint")


# Exact radius index -------------------------------------------------------
#
# A cell is ``fold`` times the radius wide.  Latitude bands are that high.  Each band
# has its own longitude grid: with ``L`` the largest |latitude| of the band and of what
# lies within the radius of it, two points there closer than the radius differ in
# longitude by at most ``2 asin(sin(r / 2R) / cos L)``, the band's reach.  The band's
# circle is split into ``n`` equal cells at least ``fold`` times that wide, wrapping at
# the 180 degree meridian; near a pole, where fewer than four cells fit, the band has one
# cell.  A point is copied into those cells only that its reach touches, so wide cells
# take few copies (about ``(1 + 2 / fold) ** 2``), and narrow ones hold fewer strangers.


class RadiusGrid:
    """Cell expressions of the exact radius index for one radius."""

    def __init__(self, radius_m: float, fold: int = 1):
        if not radius_m > 0:
            raise ValueError(f"radius must be positive, got {radius_m}")
        self.fold = fold
        self.theta = float(radius_m) / EARTH_RADIUS_M
        self.reach_deg = math.degrees(self.theta) * (1 + CELL_SLACK)
        self.band_deg = self.reach_deg * fold

    def band(self, lat: Column) -> Column:
        return F.floor((lat + F.lit(90.0)) / F.lit(self.band_deg)).cast("bigint")

    def lon_reach(self, band: Column) -> Column:
        """Degrees of longitude that the radius can span in and next to ``band``; 360 around a pole."""
        south = F.abs(band.cast("double") * F.lit(self.band_deg) - F.lit(90.0 + self.reach_deg))
        north = F.abs((band + 1).cast("double") * F.lit(self.band_deg) - F.lit(90.0 - self.reach_deg))
        edge = F.least(F.greatest(south, north), F.lit(90.0))
        arg = F.lit(math.sin(self.theta / 2)) / F.cos(F.radians(edge))
        return F.when(arg >= F.lit(1.0), F.lit(360.0)).otherwise(F.degrees(F.asin(arg) * 2) * F.lit(1 + CELL_SLACK))

    def lon_cells(self, reach: Column) -> Column:
        """Number of longitude cells in a band of that reach (1 near the poles)."""
        n = F.floor(F.lit(360.0 / self.fold) / reach).cast("bigint")
        return F.when(n < F.lit(4), F.lit(1).cast("bigint")).otherwise(n)

    @staticmethod
    def lon_cell(lon: Column, n: Column) -> Column:
        return F.floor((lon + F.lit(180.0)) * n.cast("double") / F.lit(360.0)).cast("bigint")

    def with_own_cell(self, df: DataFrame, lat: str, lon: str, band_out: str, lon_out: str) -> DataFrame:
        """Adds the point's cell in its own band's grid."""
        df = df.withColumn(band_out, self.band(F.col(lat)))
        df = df.withColumn("_n", self.lon_cells(self.lon_reach(F.col(band_out))))
        return df.withColumn(lon_out, F.pmod(self.lon_cell(F.col(lon), F.col("_n")), F.col("_n"))).drop("_n")

    def with_neighbour_cells(self, df: DataFrame, lat: str, lon: str, band_out: str, lon_out: str) -> DataFrame:
        """One row per cell that can hold a point within the radius.

        Each step is a small expression, so the expansion stays in generated code.
        """
        reach = F.lit(self.reach_deg)
        df = df.withColumn(band_out, F.explode(F.sequence(self.band(F.col(lat) - reach), self.band(F.col(lat) + reach))))
        df = df.withColumn("_r", self.lon_reach(F.col(band_out)))
        df = df.withColumn("_n", self.lon_cells(F.col("_r")))
        west, east = (self.lon_cell(F.col(lon) + way * F.col("_r"), F.col("_n")) for way in (-1, 1))
        one = F.col("_n") == F.lit(1)
        df = df.withColumn("_c", F.explode(F.sequence(F.when(one, F.lit(0)).otherwise(west), F.when(one, F.lit(0)).otherwise(east))))
        return df.withColumn(lon_out, F.pmod("_c", "_n")).drop("_n", "_r", "_c")


class BoxGrid:
    """Plain floor cells, ``fold`` times the given widths in degrees, used for the width-box test; longitude does not wrap."""

    def __init__(self, lat_width: float, lon_width: float, fold: int = 1):
        self.widths = [w * (1 + CELL_SLACK) for w in (lat_width, lon_width)]
        self.fold = fold

    def _cell(self, value: Column, width: float) -> Column:
        return floor_cell(value, F.lit(1.0 / (width * self.fold)))

    def with_own_cell(self, df: DataFrame, lat: str, lon: str, band_out: str, lon_out: str) -> DataFrame:
        for value, width, out in zip((lat, lon), self.widths, (band_out, lon_out)):
            df = df.withColumn(out, self._cell(F.col(value), width))
        return df

    def with_neighbour_cells(self, df: DataFrame, lat: str, lon: str, band_out: str, lon_out: str) -> DataFrame:
        """One row per cell that can hold a point less than a width away in both axes."""
        for value, width, out in zip((lat, lon), self.widths, (band_out, lon_out)):
            ends = (self._cell(F.col(value) + F.lit(way * width), width) for way in (-1, 1))
            df = df.withColumn(out, F.explode(F.sequence(*ends)))
        return df
