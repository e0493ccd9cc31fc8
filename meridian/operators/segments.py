"""Average order quantity by market segment.

The question: over the line items of orders placed by customers of a market
segment, what is the average quantity?  Keys pass between the three tables as
semi joins, so a customer or order key that repeats never multiplies line items,
while a line item that repeats counts once per occurrence.

Quantities are cut to their integer part before summing, and the answer is
``floor(100 * (total / n))`` with the division in double precision.

Scale notes.  Line items are folded to one (sum, count) row per order key before
they meet the order keys: the partial aggregate runs map-side, so the shuffle
carries at most one row per order and task, and the following join reuses the
order-key partitioning.  No side is forced to broadcast; adaptive execution
turns a join into a broadcast only when the runtime size of a side is under
``spark.sql.autoBroadcastJoinThreshold`` and splits skewed customer keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.running import with_running_totals


def whole_units(quantity: Column) -> Column:
    """Integer part of a quantity, cut toward zero (17.9 gives 17, -1.5 gives -1)."""
    return quantity.cast("bigint")


def truncated_average_x100(total: Column, n: Column) -> Column:
    """``floor(100 * (total / n))`` with the division done first in double; NULL when n is 0."""
    ratio = F.try_divide(total.cast("double"), n.cast("double"))
    return F.floor(ratio * F.lit(100.0)).cast("bigint")


def segment_customers(customer: DataFrame, segment: str) -> DataFrame:
    """Distinct ``c_custkey`` of customers whose segment equals ``segment`` exactly."""
    return (
        customer.where((F.col("c_mktsegment") == F.lit(segment)) & F.col("c_custkey").isNotNull())
        .select("c_custkey")
        .distinct()
    )


def segment_orders(orders: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Distinct ``o_orderkey`` of orders placed by one of ``customer_keys`` (column ``c_custkey``)."""
    return (
        orders.where(F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull())
        .select("o_orderkey", "o_custkey")
        .join(customer_keys, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        .select("o_orderkey")
        .distinct()
    )


def segment_lineitems(lineitem: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Line items whose ``l_orderkey`` is one of ``order_keys`` (column ``o_orderkey``); repeats stay."""
    return (
        lineitem.where(F.col("l_orderkey").isNotNull())
        .select("l_orderkey", "l_quantity")
        .join(order_keys, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    )


def quantity_totals(lineitems: DataFrame, quantity: str = "l_quantity") -> DataFrame:
    """One row: ``total`` = sum of whole units of the non-null quantities, ``n`` = their count."""
    q = F.col(quantity)
    return lineitems.agg(F.sum(whole_units(q)).alias("total"), F.count(q).alias("n"))


def order_quantity_totals(lineitem: DataFrame) -> DataFrame:
    """Per order key: whole-unit sum, count and exact sum of quantities.

    This is the map-side reduction that keeps the line-item shuffle at one row per
    order and task.
    """
    q = F.col("l_quantity")
    return (
        lineitem.where(F.col("l_orderkey").isNotNull())
        .groupBy("l_orderkey")
        .agg(
            F.sum(whole_units(q)).alias("units"),
            F.count(q).alias("n"),
            F.sum(q.cast("double")).alias("exact_sum"),
        )
    )


def segment_avg(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, segment: str) -> DataFrame:
    """One row ``avg_x100`` for one segment; NULL when the segment has no quantities."""
    orders_of_segment = segment_orders(orders, segment_customers(customer, segment))
    per_order = order_quantity_totals(lineitem)
    totals = per_order.join(
        orders_of_segment, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi"
    ).agg(F.sum("units").alias("total"), F.sum("n").alias("n"))
    return totals.select(truncated_average_x100(F.col("total"), F.col("n")).alias("avg_x100"))


def segment_order_keys(orders: DataFrame, customer: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Distinct ``(segment, o_orderkey)`` for every segment, or only for those in ``segments``.

    A customer key listed under two segments gives its orders to both.
    """
    cust = customer.where(F.col("c_mktsegment").isNotNull() & F.col("c_custkey").isNotNull()).select(
        F.col("c_mktsegment").alias("segment"), "c_custkey"
    )
    if segments is not None:
        cust = cust.join(segments.select("segment").where(F.col("segment").isNotNull()).distinct(), "segment", "left_semi")
    cust = cust.distinct()
    ords = orders.where(F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull()).select(
        "o_orderkey", "o_custkey"
    )
    return (
        ords.join(cust, F.col("o_custkey") == F.col("c_custkey"), "inner")
        .select("segment", "o_orderkey")
        .distinct()
    )


def segment_quantity_stats(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, segments: DataFrame | None = None
) -> DataFrame:
    """Per segment: ``total`` whole units, ``n`` quantities and ``exact_sum`` of the quantities."""
    keys = segment_order_keys(orders, customer, segments)
    per_order = order_quantity_totals(lineitem)
    return (
        keys.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
        .groupBy("segment")
        .agg(F.sum("units").alias("total"), F.sum("n").alias("n"), F.sum("exact_sum").alias("exact_sum"))
    )


def all_segments(customer: DataFrame) -> DataFrame:
    return customer.where(F.col("c_mktsegment").isNotNull()).select(F.col("c_mktsegment").alias("segment")).distinct()


def segment_avg_all(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """``avg_x100`` for every non-null segment of ``customer``; NULL for a segment without quantities."""
    stats = segment_quantity_stats(lineitem, orders, customer)
    return all_segments(customer).join(stats, "segment", "left").select(
        "segment", truncated_average_x100(F.col("total"), F.col("n")).alias("avg_x100")
    )


def segment_avg_exact(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Mean quantity per segment with fractions kept; NULL for a segment without quantities."""
    stats = segment_quantity_stats(lineitem, orders, customer)
    return all_segments(customer).join(stats, "segment", "left").select(
        "segment", F.try_divide(F.col("exact_sum"), F.col("n").cast("double")).alias("avg_quantity")
    )


def segment_avg_batch(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer per request row ``(query_id, segment)``; repeats get equal answers.

    Only requested segments are computed.  The segment name matches exactly and a
    NULL segment never matches.
    """
    stats = segment_quantity_stats(lineitem, orders, customer, requests)
    answers = stats.select(
        F.col("segment").alias("answered_segment"), truncated_average_x100(F.col("total"), F.col("n")).alias("avg_x100")
    )
    return requests.join(answers, F.col("segment") == F.col("answered_segment"), "left").select(
        "query_id", "segment", "avg_x100"
    )


def union_keys(*frames: DataFrame, name: str = "custkey") -> DataFrame:
    """Distinct non-null values of the single column of each frame, under one name."""
    if not frames:
        raise ValueError("union_keys needs at least one frame")
    cols = [f.select(F.col(f.columns[0]).cast("bigint").alias(name)) for f in frames]
    out = cols[0]
    for other in cols[1:]:
        out = out.unionByName(other)
    return out.where(F.col(name).isNotNull()).distinct()


def segment_quantity_distribution(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Per segment and whole-unit quantity: the number of line items, each counted per occurrence.

    Line items are first counted per ``(order, units)`` map-side, so the join with
    the segment order keys moves at most one row per order and quantity.
    """
    keys = segment_order_keys(orders, customer)
    per_order = (
        lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_quantity").isNotNull())
        .groupBy("l_orderkey", whole_units(F.col("l_quantity")).alias("units"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        keys.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "inner")
        .groupBy("segment", "units")
        .agg(F.sum("n").cast("bigint").alias("n_items"))
    )


def key_customers(lineitem: DataFrame, orders: DataFrame, customer: DataFrame) -> DataFrame:
    """``segment, rank, c_custkey, quantity, running_quantity``: the fewest customers with half of each segment's quantity.

    Customers are ranked by the quantity they ordered, ties by the smaller key.
    Repeated orders and customers multiply nothing; repeated line items count each time.
    """
    per_order = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum("l_quantity").alias("quantity"))
    placed = orders.select("o_orderkey", F.col("o_custkey").alias("c_custkey")).distinct()
    per_customer = placed.join(per_order, "o_orderkey").groupBy("c_custkey").agg(F.sum("quantity").cast("decimal(25,2)").alias("quantity"))
    members = customer.select(F.col("c_mktsegment").alias("segment"), "c_custkey").distinct()
    ranked = with_running_totals(members.join(per_customer.where("quantity > 0"), "c_custkey"), "segment", [F.desc("quantity"), F.col("c_custkey")], "quantity")
    return ranked.where((F.col("running") - F.col("quantity")) * 2 < F.col("total")).select(
        "segment", F.col("rank").cast("bigint").alias("rank"), "c_custkey", "quantity", F.col("running").cast("decimal(25,2)").alias("running_quantity")
    )
