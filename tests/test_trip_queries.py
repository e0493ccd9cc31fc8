import pytest
from meridian.plans import trip_queries as tq
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows

CASES = [
    (tq.valid_trips_query, tq.VALID_TRIPS_SQL),
    (tq.trip_validation_report_query, tq.TRIP_VALIDATION_REPORT_SQL),
    (tq.trip_projection_query, tq.TRIP_PROJECTION_SQL),
    (tq.haversine_distance_query, tq.HAVERSINE_DISTANCE_SQL),
    (tq.grid_cell_size_query, tq.GRID_CELL_SIZE_SQL),
    (tq.geo_grid_cells_query, tq.GEO_GRID_CELLS_SQL),
    (tq.time_buckets_query, tq.TIME_BUCKETS_SQL),
    (tq.neighbor_cells_query, tq.NEIGHBOR_CELLS_SQL),
    (tq.cell_candidates_query, tq.CELL_CANDIDATES_SQL),
    (tq.cell_trip_counts_query, tq.CELL_TRIP_COUNTS_SQL),
    (tq.time_band_join_query, tq.TIME_BAND_JOIN_SQL),
    (tq.bbox_join_query, tq.BBOX_JOIN_SQL),
    (tq.radius_join_query, tq.RADIUS_JOIN_SQL),
    (tq.return_trips_query, tq.RETURN_TRIPS_SQL),
    (tq.return_trip_count_query, tq.RETURN_TRIP_COUNT_SQL),
    (tq.return_trip_count_by_radius_query, tq.RETURN_TRIP_COUNT_BY_RADIUS_SQL),
    (tq.return_trips_distinct_query, tq.RETURN_TRIPS_DISTINCT_SQL),
    (tq.trip_return_summary_query, tq.TRIP_RETURN_SUMMARY_SQL),
    (tq.return_trips_daily_query, tq.RETURN_TRIPS_DAILY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    assert_same_rows(frame_rows(query(spark, base)), duckdb_rows(sql, base, ["taxi_trips"]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_estimate_within_ten_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = tq.return_trip_count_query(spark, base).collect()[0]["n_pairs"]
    est = tq.approx_return_trip_count_query(spark, base).collect()[0]["n_pairs_est"]
    assert abs(est - exact) <= 0.1 * exact
