import pytest
from pyspark.sql import Row

from meridian.operators import segments as seg
from meridian.plans import segment_queries as sq
from tests.helpers import assert_same_rows, duckdb_rows, frame_rows

TABLES = ["customer", "orders", "lineitem", "segment_requests"]

CASES = [
    (sq.segment_filter_query, sq.SEGMENT_FILTER_SQL),
    (sq.segment_orders_query, sq.SEGMENT_ORDERS_SQL),
    (sq.segment_lineitems_query, sq.SEGMENT_LINEITEMS_SQL),
    (sq.quantity_totals_query, sq.QUANTITY_TOTALS_SQL),
    (sq.segment_avg_quantity_query, sq.SEGMENT_AVG_QUANTITY_SQL),
    (sq.segment_avg_all_query, sq.SEGMENT_AVG_ALL_SQL),
    (sq.segment_avg_exact_query, sq.SEGMENT_AVG_EXACT_SQL),
    (sq.segment_avg_batch_query, sq.SEGMENT_AVG_BATCH_SQL),
    (sq.key_set_union_query, sq.KEY_SET_UNION_SQL),
    (sq.segment_quantity_distribution_query, sq.SEGMENT_QUANTITY_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    assert_same_rows(frame_rows(query(spark, base)), duckdb_rows(sql, base, TABLES))


def test_known_values(spark, data_root):
    rows = sq.segment_avg_quantity_query(spark, f"{data_root}/sf0.001").collect()
    assert rows == [Row(avg_x100=2564)]
    rows = sq.segment_avg_quantity_query(spark, f"{data_root}/sf0.01").collect()
    assert rows == [Row(avg_x100=2516)]


def _tables(spark, quantities, order_of_line=None, extra_orders=()):
    customer = spark.createDataFrame([(1, "MACHINERY"), (2, "BUILDING")], "c_custkey bigint, c_mktsegment string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (20, 2), *extra_orders], "o_orderkey bigint, o_custkey bigint")
    order_of_line = order_of_line or [10] * len(quantities)
    lineitem = spark.createDataFrame(list(zip(order_of_line, quantities)), "l_orderkey bigint, l_quantity double")
    return lineitem, orders, customer


@pytest.mark.parametrize(
    "quantities,orders,expected",
    [
        ([1.0, 2.0, 2.0], None, 166),
        ([1.9, 2.9], None, 150),
        ([1.0] * 21 + [2.0] * 4, None, 115),
    ],
)
def test_truncation_order(spark, quantities, orders, expected):
    lineitem, o, c = _tables(spark, quantities, orders)
    got = seg.segment_avg(lineitem, o, c, "MACHINERY").collect()[0]["avg_x100"]
    assert got == expected


def test_repeated_order_key_does_not_multiply(spark):
    lineitem, orders, customer = _tables(spark, [10.0, 20.0], [10, 11], extra_orders=[(10, 1)])
    assert seg.segment_avg(lineitem, orders, customer, "MACHINERY").collect()[0]["avg_x100"] == 1500


def test_no_rows_gives_null(spark):
    lineitem, orders, customer = _tables(spark, [10.0], [20])
    assert seg.segment_avg(lineitem, orders, customer, "MACHINERY").collect()[0]["avg_x100"] is None
    assert seg.segment_avg(lineitem, orders, customer, "machinery").collect()[0]["avg_x100"] is None


def test_batch_keeps_every_request(spark):
    lineitem, orders, customer = _tables(spark, [3.0, 4.0], [10, 20])
    requests = spark.createDataFrame(
        [(0, "MACHINERY"), (1, "MACHINERY"), (2, None), (3, "BUILDING "), (4, "BUILDING")],
        "query_id bigint, segment string",
    )
    got = {r["query_id"]: r["avg_x100"] for r in seg.segment_avg_batch(lineitem, orders, customer, requests).collect()}
    assert got == {0: 300, 1: 300, 2: None, 3: None, 4: 400}
