"""Pipe-terminated TPC-H text: strict parsing into typed tables, with a quarantine for bad lines.

A line is good when, after one trailing carriage return is dropped, it ends with
``|`` and the text before that final ``|`` splits on ``|`` into exactly the
relation's number of fields, each of which parses as its type:

* integers: an optional minus and digits only, within 64 or 32 bits;
* decimals: at most two fraction digits, within ``decimal(15,2)``;
* dates: a real calendar date written ``yyyy-mm-dd``;
* strings: kept exactly, with no trimming.

Parsing is one map-side projection of built-in expressions; nothing leaves the
JVM.  Every other line, blank ones included, goes to the quarantine with its
file name, line number and text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.sources.versioned import publish_parquet

# Field names and kinds of the three relations, in file order.
CUSTOMER_FIELDS = [
    ("c_custkey", "long"), ("c_name", "str"), ("c_address", "str"), ("c_nationkey", "int"),
    ("c_phone", "str"), ("c_acctbal", "dec"), ("c_mktsegment", "str"), ("c_comment", "str"),
]
ORDERS_FIELDS = [
    ("o_orderkey", "long"), ("o_custkey", "long"), ("o_orderstatus", "str"), ("o_totalprice", "dec"),
    ("o_orderdate", "date"), ("o_orderpriority", "str"), ("o_clerk", "str"), ("o_shippriority", "int"),
    ("o_comment", "str"),
]
LINEITEM_FIELDS = [
    ("l_orderkey", "long"), ("l_partkey", "long"), ("l_suppkey", "long"), ("l_linenumber", "int"),
    ("l_quantity", "dec"), ("l_extendedprice", "dec"), ("l_discount", "dec"), ("l_tax", "dec"),
    ("l_returnflag", "str"), ("l_linestatus", "str"), ("l_shipdate", "date"), ("l_commitdate", "date"),
    ("l_receiptdate", "date"), ("l_shipinstruct", "str"), ("l_shipmode", "str"), ("l_comment", "str"),
]

RELATIONS = {
    "customer.tbl": ("customer", CUSTOMER_FIELDS),
    "orders.tbl": ("orders", ORDERS_FIELDS),
    "lineitem.tbl": ("lineitem", LINEITEM_FIELDS),
}

# Text shape of each field kind; a line's fields, joined by "|", must match as a whole.
_SHAPES = {
    "long": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "dec": r"-?[0-9]+(?:\.[0-9]{1,2})?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "str": r"[^|]*",
}

_TYPES = {"long": "bigint", "int": "int", "dec": "decimal(15,2)", "date": "date"}


def line_pattern(fields: list[tuple[str, str]]) -> str:
    """Anchored pattern for the text before the final ``|`` of a good line."""
    return r"\A" + r"\|".join(_SHAPES[kind] for _, kind in fields) + r"\z"


@dataclass
class ParsedText:
    """Good lines as typed rows (``line_no`` first) and the quarantined lines."""

    rows: DataFrame
    rejected: DataFrame


def judged_lines(lines: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """``good, file_name, line_no, line`` of every line of one relation, and a struct ``row`` of its typed fields.

    One anchored pattern checks the number of fields and the text shape of every
    field at once; checked casts then test ranges (64 or 32 bits,
    ``decimal(15,2)``) and that dates are real calendar days.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    staged = lines.select("file_name", "line_no", "line", text.alias("_text"))
    t = F.col("_text")
    body = F.expr("substring(_text, 1, length(_text) - 1)")
    staged = staged.select(
        "file_name",
        "line_no",
        "line",
        (F.coalesce(t.endswith("|"), F.lit(False)) & F.coalesce(body.rlike(line_pattern(fields)), F.lit(False))).alias("_shaped"),
        F.split(body, r"\|", -1).alias("_parts"),
    )
    shaped = F.col("_shaped")
    values = []
    ok = shaped
    for i, (name, kind) in enumerate(fields):
        field = F.get(F.col("_parts"), i)
        if kind == "str":
            values.append(field.alias(name))
            continue
        value = field.try_cast(_TYPES[kind])
        values.append(value.alias(name))
        ok = ok & value.isNotNull()
    return staged.select(F.coalesce(ok, F.lit(False)).alias("good"), "file_name", "line_no", "line", F.struct("line_no", *values).alias("row"))


def parse_tbl_lines(lines: DataFrame, fields: list[tuple[str, str]]) -> ParsedText:
    """Parse ``(file_name, line_no, line)`` rows of one relation; each of the two results parses the text anew."""
    judged = judged_lines(lines, fields)
    # Rows leave through a generator rather than a filter on the verdict, which the
    # optimizer would push below the projections, repeating the split and every
    # cast per field.
    rows = judged.select(F.inline(F.when(F.col("good"), F.array("row"))))
    rejected = judged.select(F.inline(F.when(~F.col("good"), F.array(F.struct("file_name", "line_no", "line")))))
    return ParsedText(rows=rows, rejected=rejected)


def parse_relation(tpch_lines: DataFrame, file_name: str) -> ParsedText:
    """Parse the lines of one file of a ``(file_name, line_no, line)`` table."""
    _, fields = RELATIONS[file_name]
    return parse_tbl_lines(tpch_lines.where(F.col("file_name") == F.lit(file_name)), fields)


def load_relation(tpch_lines: DataFrame, file_name: str, root: str) -> ParsedText:
    """Parse one file once and publish the result as the newest version of the table at ``root``.

    The partition ``good=true`` holds the typed rows and ``good=false`` the
    quarantine: ``file_name``, ``line_no`` and the unchanged ``line``.  Both are
    returned as read back from what this call wrote.
    """
    _, fields = RELATIONS[file_name]
    judged = judged_lines(tpch_lines.where(F.col("file_name") == F.lit(file_name)), fields)
    good = F.col("good")
    kept = judged.select(
        "file_name", "line_no", F.when(~good, F.col("line")).alias("line"), *[F.when(good, F.col(f"row.{n}")).alias(n) for n, _ in fields], "good"
    )
    path = publish_parquet(kept, root, partition_by=["good"])
    table = tpch_lines.sparkSession.read.schema(kept.schema).parquet(path)
    return ParsedText(rows=table.where(good).select("line_no", *[n for n, _ in fields]), rejected=table.where(~good).select("file_name", "line_no", "line"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of text files split on ``\\n`` only; a lone carriage return stays inside its line."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def line_counts(spark, paths: dict[str, str]) -> DataFrame:
    """``(file_name, n_lines)`` for text files or folders given by name.

    Blank lines count, a carriage return does not end a line and an unterminated
    last line counts.
    """
    if not paths:
        raise ValueError("no files given")
    frames = [read_text_lines(spark, p).agg(F.count(F.lit(1)).alias("n_lines")).select(F.lit(name).alias("file_name"), "n_lines") for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_tbl(spark, path: str, file_name: str) -> ParsedText:
    """Parse pipe-terminated text files at ``path`` as the relation of ``file_name`` (e.g. ``"orders.tbl"``).

    ``line_no`` is a position id that increases with the line order inside each
    file split; it identifies a line for the quarantine but is not a line count.
    """
    _, fields = RELATIONS[file_name]
    lines = spark.read.text(path, lineSep="\n").select(
        F.lit(file_name).alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    return parse_tbl_lines(lines, fields)
