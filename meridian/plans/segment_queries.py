"""Segment-average jobs over the ``customer``, ``orders`` and ``lineitem`` tables of a dataset folder.

Each job takes ``(spark, base_dir)``.  The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their own names; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import segments as seg
from meridian.sources.tables import read_table

DEFAULT_SEGMENT = "MACHINERY"


def _customer(spark, base_dir):
    return read_table(spark, base_dir, "customer", ["c_custkey", "c_mktsegment"])


def _orders(spark, base_dir):
    return read_table(spark, base_dir, "orders", ["o_orderkey", "o_custkey"])


def _lineitem(spark, base_dir):
    return read_table(spark, base_dir, "lineitem", ["l_orderkey", "l_quantity"])


def segment_filter_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return seg.segment_customers(_customer(spark, base_dir), segment)


def segment_orders_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return seg.segment_orders(_orders(spark, base_dir), seg.segment_customers(_customer(spark, base_dir), segment))


def segment_lineitems_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return seg.segment_lineitems(_lineitem(spark, base_dir), segment_orders_query(spark, base_dir, segment))


def quantity_totals_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return seg.quantity_totals(segment_lineitems_query(spark, base_dir, segment))


def segment_avg_quantity_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    return seg.segment_avg(_lineitem(spark, base_dir), _orders(spark, base_dir), _customer(spark, base_dir), segment)


def segment_avg_all_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.segment_avg_all(_lineitem(spark, base_dir), _orders(spark, base_dir), _customer(spark, base_dir))


def segment_avg_exact_query(spark: SparkSession, base_dir: str) -> DataFrame:
    lineitem = read_table(spark, base_dir, "lineitem", ["l_orderkey", "l_quantity"])
    return seg.segment_avg_exact(lineitem, _orders(spark, base_dir), _customer(spark, base_dir))


def segment_avg_batch_query(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "segment_requests", ["query_id", "segment"])
    return seg.segment_avg_batch(
        _lineitem(spark, base_dir), _orders(spark, base_dir), _customer(spark, base_dir), requests
    )


def key_set_union_query(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT) -> DataFrame:
    customers = seg.segment_customers(_customer(spark, base_dir), segment)
    finished = (
        read_table(spark, base_dir, "orders", ["o_custkey", "o_orderstatus"])
        .where(F.col("o_orderstatus") == F.lit("F"))
        .select("o_custkey")
    )
    return seg.union_keys(customers, finished, name="custkey")


def segment_quantity_distribution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.segment_quantity_distribution(_lineitem(spark, base_dir), _orders(spark, base_dir), _customer(spark, base_dir))


# Plain-SQL statements of the same results.

SEGMENT_FILTER_SQL = """
SELECT DISTINCT c_custkey FROM customer
WHERE c_mktsegment = 'MACHINERY' AND c_custkey IS NOT NULL
"""

SEGMENT_ORDERS_SQL = """
SELECT DISTINCT o_orderkey FROM orders
WHERE o_orderkey IS NOT NULL
  AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = 'MACHINERY')
"""

SEGMENT_LINEITEMS_SQL = """
SELECT l_orderkey, l_quantity FROM lineitem
WHERE l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_custkey IN
                     (SELECT c_custkey FROM customer WHERE c_mktsegment = 'MACHINERY'))
"""

QUANTITY_TOTALS_SQL = """
SELECT CAST(sum(trunc(l_quantity)) AS BIGINT) AS total, count(l_quantity) AS n
FROM lineitem
WHERE l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_custkey IN
                     (SELECT c_custkey FROM customer WHERE c_mktsegment = 'MACHINERY'))
"""

SEGMENT_AVG_QUANTITY_SQL = """
SELECT CAST(floor(CAST(sum(trunc(l_quantity)) AS DOUBLE) / nullif(count(l_quantity), 0) * 100) AS BIGINT) AS avg_x100
FROM lineitem
WHERE l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_custkey IN
                     (SELECT c_custkey FROM customer WHERE c_mktsegment = 'MACHINERY'))
"""

SEGMENT_AVG_ALL_SQL = """
WITH segs AS (SELECT DISTINCT c_mktsegment AS segment FROM customer WHERE c_mktsegment IS NOT NULL),
per_seg AS (
  SELECT s.segment,
         sum(trunc(l.l_quantity)) AS total, count(l.l_quantity) AS n
  FROM segs s
  JOIN lineitem l ON l.l_orderkey IN (
       SELECT o_orderkey FROM orders WHERE o_custkey IN
         (SELECT c_custkey FROM customer c WHERE c.c_mktsegment = s.segment))
  GROUP BY s.segment)
SELECT s.segment, CAST(floor(CAST(p.total AS DOUBLE) / nullif(p.n, 0) * 100) AS BIGINT) AS avg_x100
FROM segs s LEFT JOIN per_seg p USING (segment)
"""

SEGMENT_AVG_EXACT_SQL = """
WITH segs AS (SELECT DISTINCT c_mktsegment AS segment FROM customer WHERE c_mktsegment IS NOT NULL),
per_seg AS (
  SELECT s.segment, avg(l.l_quantity) AS avg_quantity
  FROM segs s
  JOIN lineitem l ON l.l_orderkey IN (
       SELECT o_orderkey FROM orders WHERE o_custkey IN
         (SELECT c_custkey FROM customer c WHERE c.c_mktsegment = s.segment))
  GROUP BY s.segment)
SELECT s.segment, p.avg_quantity
FROM segs s LEFT JOIN per_seg p USING (segment)
"""

SEGMENT_AVG_BATCH_SQL = """
WITH per_seg AS (
  SELECT s.segment, sum(trunc(l.l_quantity)) AS total, count(l.l_quantity) AS n
  FROM (SELECT DISTINCT segment FROM segment_requests WHERE segment IS NOT NULL) s
  JOIN lineitem l ON l.l_orderkey IN (
       SELECT o_orderkey FROM orders WHERE o_custkey IN
         (SELECT c_custkey FROM customer c WHERE c.c_mktsegment = s.segment))
  GROUP BY s.segment)
SELECT r.query_id, r.segment, CAST(floor(CAST(p.total AS DOUBLE) / nullif(p.n, 0) * 100) AS BIGINT) AS avg_x100
FROM segment_requests r LEFT JOIN per_seg p ON p.segment = r.segment
"""

KEY_SET_UNION_SQL = """
SELECT c_custkey AS custkey FROM customer WHERE c_mktsegment = 'MACHINERY' AND c_custkey IS NOT NULL
UNION
SELECT o_custkey FROM orders WHERE o_orderstatus = 'F' AND o_custkey IS NOT NULL
"""

SEGMENT_QUANTITY_DISTRIBUTION_SQL = """
WITH segs AS (SELECT DISTINCT c_mktsegment AS segment FROM customer WHERE c_mktsegment IS NOT NULL)
SELECT s.segment, CAST(trunc(l.l_quantity) AS BIGINT) AS units, count(*) AS n_items
FROM segs s
JOIN lineitem l ON l.l_quantity IS NOT NULL AND l.l_orderkey IN (
     SELECT o_orderkey FROM orders WHERE o_custkey IN
       (SELECT c_custkey FROM customer c WHERE c.c_mktsegment = s.segment))
GROUP BY 1, 2
"""
