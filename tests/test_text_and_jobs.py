import pytest
from pyspark.sql import functions as F

from meridian.operators.upsert import upsert
from meridian.plans import segment_queries as sq
from meridian.plans import text_queries as xq
from meridian.runtime import scratch_path
from meridian.sources import tbl_text
from meridian.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows

SCAN_CASES = [
    (xq.tbl_scan_customer_query, xq.TBL_SCAN_CUSTOMER_SQL),
    (xq.tbl_scan_orders_query, xq.TBL_SCAN_ORDERS_SQL),
    (xq.tbl_scan_lineitem_query, xq.TBL_SCAN_LINEITEM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SCAN_CASES, ids=[c[0].__name__ for c in SCAN_CASES])
def test_scans_match_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    assert_same_rows(frame_rows(query(spark, base)), duckdb_rows(sql, base, ["tpch_lines"]))


def test_strict_fields(spark):
    # Made-up lines: a good one, then one with each kind of fault.
    good = "1|Customer#1|addr|5|25-989-741-2988|711.56|BUILDING|nice|"
    lines = [
        good,
        good + "\r",
        "1|Customer#1|addr|5|25-989-741-2988|711.56|BUILDING|nice",
        "1|Customer#1|addr|5|25-989-741-2988|711.567|BUILDING|nice|",
        "1x|Customer#1|addr|5|25-989-741-2988|711.56|BUILDING|nice|",
        "1|Customer#1|addr|99999999999|25-989-741-2988|711.56|BUILDING|nice|",
        "1|Customer#1|addr|5|25-989-741-2988|711.56|BUILDING|a|b|",
        "",
        "1|Customer#1|addr| 5|25-989-741-2988|711.56|BUILDING|nice|",
        "-7|Ñame|  spaced  |-5|p|-0.50| MACHINERY |x|",
    ]
    df = spark.createDataFrame([("customer.tbl", i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    parsed = tbl_text.parse_relation(df, "customer.tbl")
    good_rows = {r["line_no"]: r for r in parsed.rows.collect()}
    assert sorted(good_rows) == [0, 1, 9]
    assert good_rows[9]["c_address"] == "  spaced  " and good_rows[9]["c_mktsegment"] == " MACHINERY "
    assert float(good_rows[9]["c_acctbal"]) == -0.5
    assert sorted(r["line_no"] for r in parsed.rejected.collect()) == [2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("file_name", list(tbl_text.RELATIONS))
def test_one_parse_keeps_the_quarantine(spark, data_root, file_name):
    lines = read_table(spark, f"{data_root}/odd", "tpch_lines")
    loaded = tbl_text.load_relation(lines, file_name, scratch_path(spark, "quarantine-test"))
    parsed = tbl_text.parse_relation(lines, file_name)
    assert loaded.rejected.columns == ["file_name", "line_no", "line"]
    assert_same_rows(frame_rows(loaded.rows), frame_rows(parsed.rows))
    assert_same_rows(frame_rows(loaded.rejected), frame_rows(parsed.rejected))
    assert loaded.rows.count() + loaded.rejected.count() == lines.where(F.col("file_name") == file_name).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_load_counts(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    lines = read_table(spark, base, "tpch_lines")
    root = scratch_path(spark, "load-test")
    first = {r["file_name"]: r.asDict() for r in xq.load_tpch_text(spark, lines, root).collect()}
    again = {r["file_name"]: r.asDict() for r in xq.load_tpch_text(spark, lines, root).collect()}
    assert first == again
    want = dict(duckdb_rows("SELECT file_name, count(*) FROM tpch_lines GROUP BY 1", base, ["tpch_lines"]))
    for name, row in first.items():
        assert row["n_lines"] == want[name] == row["n_loaded"] + row["n_rejected"]


def test_ordered_result_sink_matches_batch(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = xq.ordered_result_sink_query(spark, base).orderBy("line_no").collect()
    batch = sorted(sq.segment_avg_batch_query(spark, base).collect(), key=lambda r: r["query_id"])
    assert [r["value"] for r in lines] == ["NULL" if r["avg_x100"] is None else str(r["avg_x100"]) for r in batch]
    assert [r["line_no"] for r in lines] == list(range(1, len(batch) + 1))


def test_upsert_laws(spark, data_root):
    base = f"{data_root}/odd"
    trips = read_table(spark, base, "taxi_trips")
    whole = scratch_path(spark, "upsert-whole")
    once = upsert(spark, whole, trips, "trip_id")
    twice = upsert(spark, whole, trips, "trip_id")
    split = scratch_path(spark, "upsert-split")
    upsert(spark, split, trips.where(F.col("trip_id") % 3 == 0), "trip_id")
    upsert(spark, split, trips.where(F.col("trip_id") % 3 != 0), "trip_id")
    batched = upsert(spark, split, trips.where(F.col("trip_id") % 2 == 0), "trip_id")
    n_ids = trips.select("trip_id").distinct().count()
    assert once.count() == n_ids
    assert_same_rows(frame_rows(once), frame_rows(twice))
    assert_same_rows(frame_rows(once), frame_rows(batched))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segment_text_job_matches_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = frame_rows(xq.segment_avg_text_job_query(spark, base))
    assert_same_rows(got, duckdb_rows(xq.SEGMENT_AVG_TEXT_JOB_SQL, base, ["tpch_lines", "segment_requests"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_customers_match_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = frame_rows(xq.segment_key_customers_job(spark, base))
    assert got
    assert_same_rows(got, duckdb_rows(xq.SEGMENT_KEY_CUSTOMERS_SQL, base, ["tpch_lines"]))
