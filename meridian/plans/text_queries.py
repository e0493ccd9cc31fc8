"""Jobs over raw pipe-terminated text: strict scans, a typed load with quarantine and the segment job.

The input is a ``tpch_lines`` table of ``(file_name, line_no, line)`` in a
dataset folder.  Written outputs are published as new versions under the
session's shared checkpoint folder, so a rerun replaces what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import segments as seg
from meridian.plans.segment_queries import SEGMENT_AVG_BATCH_SQL
from meridian.runtime import cut_lineage, output_root
from meridian.sources import tbl_text
from meridian.sources.sinks import read_lines, write_results
from meridian.sources.tables import read_table
from meridian.sources.versioned import publish_parquet


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tpch_lines", ["file_name", "line_no", "line"])


def _scan(spark: SparkSession, base_dir: str, file_name: str) -> DataFrame:
    """Typed rows of one file; its bad lines are quarantined beside them."""
    return tbl_text.load_relation(_lines(spark, base_dir), file_name, output_root(spark, f"tbl_scan/{file_name}")).rows


def tbl_scan_customer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan(spark, base_dir, "customer.tbl")


def tbl_scan_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan(spark, base_dir, "orders.tbl")


def tbl_scan_lineitem_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scan(spark, base_dir, "lineitem.tbl")


def load_tpch_text(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parse the three files once, publish them under ``root``, report counts.

    ``root/<relation>`` holds the typed rows of a file and, in a partition of its
    own, the bad lines with ``file_name`` and ``line_no``.  Counts are read back
    from what was written.
    """
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).select("file_name", F.lit("lines").alias("kind"), "n")
    for file_name, (relation, _) in tbl_text.RELATIONS.items():
        parsed = tbl_text.load_relation(lines, file_name, f"{root}/{relation}")
        for kind, table in (("loaded", parsed.rows), ("rejected", parsed.rejected)):
            written = table.agg(F.count(F.lit(1)).alias("n"))
            counts = counts.unionByName(written.select(F.lit(file_name).alias("file_name"), F.lit(kind).alias("kind"), "n"))
    known = list(tbl_text.RELATIONS)
    return (
        counts.where(F.col("file_name").isin(known))
        .groupBy("file_name")
        .agg(
            F.sum(F.when(F.col("kind") == "lines", F.col("n")).otherwise(0)).cast("bigint").alias("n_lines"),
            F.sum(F.when(F.col("kind") == "loaded", F.col("n")).otherwise(0)).cast("bigint").alias("n_loaded"),
            F.sum(F.when(F.col("kind") == "rejected", F.col("n")).otherwise(0)).cast("bigint").alias("n_rejected"),
        )
    )


def tpch_text_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_tpch_text(spark, _lines(spark, base_dir), output_root(spark, "tpch_text_load"))


def segment_text_job(spark: SparkSession, lines: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Answer segment requests from raw text and write one line per request in ``query_id`` order.

    Typed rows and bad lines of each file go to ``root/<relation>``, answers to
    ``root/answers``.  Returns ``(query_id, segment, avg_x100)``.
    """
    tables = {}
    for file_name, (relation, _) in tbl_text.RELATIONS.items():
        tables[relation] = tbl_text.load_relation(lines, file_name, f"{root}/{relation}").rows
    answers = seg.segment_avg_batch(tables["lineitem"], tables["orders"], tables["customer"], requests)
    answers = cut_lineage(answers)
    write_results(answers, f"{root}/answers", "avg_x100", "query_id")
    return answers


def segment_avg_text_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = read_table(spark, base_dir, "segment_requests", ["query_id", "segment"])
    return segment_text_job(spark, _lines(spark, base_dir), requests, output_root(spark, "segment_avg_text_job"))


def segment_key_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few customers who together account for half of the quantity ordered in each segment, from raw text."""
    lines, root = _lines(spark, base_dir), output_root(spark, "segment_key_customers")
    tables = {relation: tbl_text.load_relation(lines, file_name, f"{root}/{relation}").rows for file_name, (relation, _) in tbl_text.RELATIONS.items()}
    return seg.key_customers(tables["lineitem"], tables["orders"], tables["customer"])


OUTCOMES = ("unreadable", "no_order", "no_customer", "traced")


def trace_lineitems(lines: DataFrame, root: str) -> DataFrame:
    """``(outcome, n_lines, quantity)``: how many line items lead to a customer, and where the others break off.

    A line item is ``traced`` if its order and that order's customer are both known.
    The others are published under ``root`` with ``line_no``, ``line`` and
    ``outcome``.  Orders and customers are reduced to distinct keys first, so a
    repeated line multiplies nothing.
    """
    item_fields = tbl_text.RELATIONS["lineitem.tbl"][1]
    items = tbl_text.judged_lines(lines.where(F.col("file_name") == "lineitem.tbl"), item_fields)
    known = F.when(F.col("good"), F.struct("row.l_orderkey", "row.l_quantity"))
    items = items.select("line_no", "line", known.alias("item")).select("line_no", "line", "item.*", F.col("item").isNotNull().alias("good"))
    customers = tbl_text.parse_relation(lines, "customer.tbl").rows.select(F.col("c_custkey").alias("o_custkey")).distinct()
    orders = tbl_text.parse_relation(lines, "orders.tbl").rows.select("o_orderkey", "o_custkey").distinct()
    orders = orders.join(customers.withColumn("found", F.lit(True)), "o_custkey", "left")
    orders = orders.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.coalesce(F.max("found"), F.lit(False)).alias("has_customer"))
    outcome = (
        F.when(~F.col("good"), "unreadable").when(F.col("has_customer").isNull(), "no_order").when(~F.col("has_customer"), "no_customer").otherwise("traced")
    )
    judged = items.join(orders, "l_orderkey", "left").select("line_no", "l_quantity", outcome.alias("outcome"), "line")
    judged = cut_lineage(judged.withColumn("line", F.when(F.col("outcome") != "traced", F.col("line"))))
    publish_parquet(judged.where("outcome != 'traced'").select("line_no", "line", "outcome"), root)
    totals = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), F.sum("l_quantity").alias("q"))
    every = lines.sparkSession.createDataFrame([(x,) for x in OUTCOMES], "outcome string")
    quantity = F.when(F.col("outcome") != "unreadable", F.coalesce("q", F.lit(0))).cast("decimal(25,2)")
    return every.join(totals, "outcome", "left").select("outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"), quantity.alias("quantity"))


def lineitem_trace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace_lineitems(_lines(spark, base_dir), output_root(spark, "lineitem_trace"))


def ordered_result_sink_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment answers per request written as text in request order, then read back."""
    answers = seg.segment_avg_batch(
        read_table(spark, base_dir, "lineitem", ["l_orderkey", "l_quantity"]),
        read_table(spark, base_dir, "orders", ["o_orderkey", "o_custkey"]),
        read_table(spark, base_dir, "customer", ["c_custkey", "c_mktsegment"]),
        read_table(spark, base_dir, "segment_requests", ["query_id", "segment"]),
    )
    return read_lines(spark, write_results(answers, output_root(spark, "ordered_result_sink"), "avg_x100", "query_id"))


TBL_SCAN_CUSTOMER_SQL = """
WITH l AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
           FROM tpch_lines WHERE file_name = 'customer.tbl'),
s AS (SELECT line_no, string_split(t[1:-2], '|') AS f FROM l WHERE suffix(t, '|'))
SELECT line_no, CAST(f[1] AS BIGINT) AS c_custkey, f[2] AS c_name, f[3] AS c_address,
       CAST(f[4] AS INTEGER) AS c_nationkey, f[5] AS c_phone, CAST(f[6] AS DECIMAL(15,2)) AS c_acctbal,
       f[7] AS c_mktsegment, f[8] AS c_comment
FROM s
WHERE len(f) = 8 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[6], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(15,2)) IS NOT NULL
"""

TBL_SCAN_ORDERS_SQL = """
WITH l AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
           FROM tpch_lines WHERE file_name = 'orders.tbl'),
s AS (SELECT line_no, string_split(t[1:-2], '|') AS f FROM l WHERE suffix(t, '|'))
SELECT line_no, CAST(f[1] AS BIGINT) AS o_orderkey, CAST(f[2] AS BIGINT) AS o_custkey, f[3] AS o_orderstatus,
       CAST(f[4] AS DECIMAL(15,2)) AS o_totalprice, CAST(f[5] AS DATE) AS o_orderdate, f[6] AS o_orderpriority,
       f[7] AS o_clerk, CAST(f[8] AS INTEGER) AS o_shippriority, f[9] AS o_comment
FROM s
WHERE len(f) = 9 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[4] AS DECIMAL(15,2)) IS NOT NULL
  AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[5] AS DATE) IS NOT NULL
  AND regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL
"""

TBL_SCAN_LINEITEM_SQL = """
WITH l AS (SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
           FROM tpch_lines WHERE file_name = 'lineitem.tbl'),
s AS (SELECT line_no, string_split(t[1:-2], '|') AS f FROM l WHERE suffix(t, '|'))
SELECT line_no, CAST(f[1] AS BIGINT) AS l_orderkey, CAST(f[2] AS BIGINT) AS l_partkey, CAST(f[3] AS BIGINT) AS l_suppkey,
       CAST(f[4] AS INTEGER) AS l_linenumber, CAST(f[5] AS DECIMAL(15,2)) AS l_quantity,
       CAST(f[6] AS DECIMAL(15,2)) AS l_extendedprice, CAST(f[7] AS DECIMAL(15,2)) AS l_discount,
       CAST(f[8] AS DECIMAL(15,2)) AS l_tax, f[9] AS l_returnflag, f[10] AS l_linestatus,
       CAST(f[11] AS DATE) AS l_shipdate, CAST(f[12] AS DATE) AS l_commitdate, CAST(f[13] AS DATE) AS l_receiptdate,
       f[14] AS l_shipinstruct, f[15] AS l_shipmode, f[16] AS l_comment
FROM s
WHERE len(f) = 16
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[5] AS DECIMAL(15,2)) IS NOT NULL
  AND regexp_full_match(f[6], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[6] AS DECIMAL(15,2)) IS NOT NULL
  AND regexp_full_match(f[7], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[7] AS DECIMAL(15,2)) IS NOT NULL
  AND regexp_full_match(f[8], '-?[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[8] AS DECIMAL(15,2)) IS NOT NULL
  AND regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[11] AS DATE) IS NOT NULL
  AND regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[12] AS DATE) IS NOT NULL
  AND regexp_full_match(f[13], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[13] AS DATE) IS NOT NULL
"""

SEGMENT_AVG_TEXT_JOB_SQL = f"""
WITH customer AS ({TBL_SCAN_CUSTOMER_SQL}),
orders AS ({TBL_SCAN_ORDERS_SQL}),
lineitem AS ({TBL_SCAN_LINEITEM_SQL}),
per_seg AS (
  SELECT s.segment, sum(trunc(l.l_quantity)) AS total, count(l.l_quantity) AS n
  FROM (SELECT DISTINCT segment FROM segment_requests WHERE segment IS NOT NULL) s
  JOIN lineitem l ON l.l_orderkey IN (
       SELECT o_orderkey FROM orders WHERE o_custkey IN
         (SELECT c_custkey FROM customer c WHERE c.c_mktsegment = s.segment))
  GROUP BY s.segment)
SELECT r.query_id, r.segment, CAST(floor(CAST(p.total AS DOUBLE) / nullif(p.n, 0) * 100) AS BIGINT) AS avg_x100
FROM segment_requests r LEFT JOIN per_seg p ON p.segment = r.segment
"""

TPCH_TEXT_LOAD_SQL = f"""
WITH loaded AS (
  SELECT 'customer.tbl' AS file_name, count(*) AS n_loaded FROM ({TBL_SCAN_CUSTOMER_SQL})
  UNION ALL SELECT 'orders.tbl', count(*) FROM ({TBL_SCAN_ORDERS_SQL})
  UNION ALL SELECT 'lineitem.tbl', count(*) FROM ({TBL_SCAN_LINEITEM_SQL})),
total AS (SELECT file_name, count(*) AS n_lines FROM tpch_lines GROUP BY file_name)
SELECT t.file_name, t.n_lines, l.n_loaded, t.n_lines - l.n_loaded AS n_rejected
FROM total t JOIN loaded l USING (file_name)
"""

LINEITEM_TRACE_SQL = f"""
WITH customer AS ({TBL_SCAN_CUSTOMER_SQL}),
orders AS ({TBL_SCAN_ORDERS_SQL}),
lineitem AS ({TBL_SCAN_LINEITEM_SQL}),
judged AS (
  SELECT CASE WHEN l_orderkey NOT IN (SELECT o_orderkey FROM orders) THEN 'no_order'
              WHEN l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_custkey IN (SELECT c_custkey FROM customer)) THEN 'no_customer'
              ELSE 'traced' END AS outcome, l_quantity
  FROM lineitem)
SELECT o.outcome, count(j.outcome) AS n_lines, coalesce(sum(j.l_quantity), 0) AS quantity
FROM (VALUES ('no_order'), ('no_customer'), ('traced')) o(outcome) LEFT JOIN judged j USING (outcome) GROUP BY o.outcome
UNION ALL
SELECT 'unreadable', (SELECT count(*) FROM tpch_lines WHERE file_name = 'lineitem.tbl') - (SELECT count(*) FROM lineitem), NULL
"""

SEGMENT_KEY_CUSTOMERS_SQL = f"""
WITH customer AS ({TBL_SCAN_CUSTOMER_SQL}),
orders AS ({TBL_SCAN_ORDERS_SQL}),
lineitem AS ({TBL_SCAN_LINEITEM_SQL}),
bought AS (
  SELECT o.o_custkey AS c_custkey, sum(l.l_quantity) AS quantity
  FROM (SELECT DISTINCT o_orderkey, o_custkey FROM orders) o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
  GROUP BY o.o_custkey HAVING sum(l.l_quantity) > 0),
ranked AS (
  SELECT c.segment, row_number() OVER w AS rank, b.c_custkey, b.quantity, sum(b.quantity) OVER w AS running_quantity,
         sum(b.quantity) OVER (PARTITION BY c.segment) AS total
  FROM (SELECT DISTINCT c_custkey, c_mktsegment AS segment FROM customer) c JOIN bought b USING (c_custkey)
  WINDOW w AS (PARTITION BY c.segment ORDER BY b.quantity DESC, b.c_custkey ROWS UNBOUNDED PRECEDING))
SELECT segment, rank, c_custkey, quantity, running_quantity FROM ranked WHERE 2 * (running_quantity - quantity) < total
"""

ORDERED_RESULT_SINK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY query_id) AS BIGINT) AS line_no,
       coalesce(CAST(avg_x100 AS VARCHAR), 'NULL') AS value
FROM ({SEGMENT_AVG_BATCH_SQL})
"""
