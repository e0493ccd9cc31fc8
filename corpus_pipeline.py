"""From raw documents to token ids: filter, drop near copies, cut shared passages, mix sources, encode.

Every stage takes the documents that the one before kept; ``run`` writes each stage's
result under the shared checkpoint folder and reads it again for the next.  The first
stage numbers the rows in ``row_id``, since a ``doc_id`` may be null or come twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.byte_bpe import read_ranks, with_checked_ids
from meridian.llm.mixing import with_copies
from meridian.llm.near_copies import copy_classes
from meridian.llm.passages import outside, without_passages
from meridian.llm.quality import with_quality
from meridian.runtime import cut_lineage, scratch_path
from meridian.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a ``row_id`` of their own in place of any that they had."""
    docs = docs.drop("row_id")
    return with_quality(docs).where("quality.kept").select(*docs.columns, F.monotonically_increasing_id().alias("row_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of copies and near copies: that of smallest ``doc_id``, where null is the smallest.

    ``row_id`` is given anew, in the order of ``doc_id``.
    """
    rows = docs.select("row_id", "doc_id").join(copy_classes(docs, key="row_id"), F.col("row_id") == F.col("id"))
    first = rows.groupBy("class_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.*")
    placed = cut_lineage(first.orderBy("doc_id", "row_id").select("row_id", F.monotonically_increasing_id().alias("place")))
    columns = [placed["place"].alias(c) if c == "row_id" else docs[c] for c in docs.columns]
    return docs.join(placed, docs["row_id"] == placed["row_id"]).select(*columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that one of smaller ``row_id`` has.

    What is left of a text keeps its line breaks, tabs and other white space.  A
    document that loses all its words goes.
    """
    cut = without_passages(docs, key="row_id").where("passages.n_removed = 0 or passages.n_removed < passages.n_words")
    text = F.when(F.col("passages.n_removed") == 0, F.col("text")).otherwise(outside("text", "passages.spans"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.drop("row_id").columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, from no row to three."""
    taken = with_copies(docs).where("mix.copies > 0")
    return taken.withColumn("mix", F.explode(F.sequence(F.lit(1), "mix.copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and whether they decode to its text."""
    encoded = with_checked_ids(docs.select("doc_id", "lang", "source", "text"), read_ranks())
    n_tokens = (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "encoded.ids", "encoded.exact")


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", drop_near_copies),
    ("shared passages", cut_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
