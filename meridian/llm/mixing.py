"""Mix documents of several sources to target weights by fitting each source's word budget.

Documents of one source are counted by their exact length.  A source whose target
exceeds its size first repeats all its documents; what is left of its budget is
met by choosing how many documents of each length to take once more.  Most of that
choice follows the source's own spread of lengths; a bounded-knapsack search over
subset sums then fits the last words.  Which documents of a length are taken
depends only on a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.runtime import cut_lineage
from meridian.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents of one length are ranked in this many parts, so that no task ranks them all.
PARTS = 256


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in order of code points, null last, take ``weights`` in turn and share
    the sum of all sizes.  A target stops at ``most`` times its source's size, and
    what it exceeds goes to the others by weight.  The share per unit of weight is
    found at the first source, in order of size for its weight, that stays below
    its bound.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("bound", F.col("source_size") * most).withColumn("full", F.col("bound") / F.col("weight"))
    before = Window.orderBy("full", "source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("full", "source").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0))) / F.sum("weight").over(after)
    shared = weighted.withColumn("share", share)
    unit = F.max(F.when(F.col("share") <= F.col("full"), F.col("share"))).over(everything)
    return shared.withColumn("unit", unit).select(
        "source", "source_size", F.least(F.col("bound").cast("double"), F.col("unit") * F.col("weight")).alias("target")
    )


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum close to ``budget``.

    ``sizes`` ascend.  A first pass takes each size in proportion, carrying what is
    missing to the next, up to a few of the largest documents below the budget.
    Subset sums over the documents left then fill that rest as far as they can.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if total == 0 or budget <= 0:
        return taken
    aim = max(0, budget - 3 * int(sizes[-1]))
    wanted = spent = 0
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        wanted += size * count
        taken[i] = min(count, max(0, (wanted * aim // total - spent) // size))
        spent += size * int(taken[i])
    rest = budget - spent
    # the documents left as single items of 1, 2, 4, ... documents of a size; by[s] is the item that first reached sum s
    items = [(i, n) for i, left in enumerate((counts - taken).tolist()) for n in _parts(min(left, rest // max(1, int(sizes[i]))))]
    by = np.full(rest + 1, -1, np.int32)
    by[0] = len(items)
    for item, (i, n) in enumerate(items):
        step = n * int(sizes[i])
        if by[rest] >= 0:
            break
        by[step:][(by[:-step] >= 0) & (by[step:] < 0)] = item
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = items[by[at]]
        taken[i] += n
        at -= n * int(sizes[i])
    return taken


def _parts(count: int) -> Iterator[int]:
    """Powers of two and a rest that add up to every number from 0 to ``count``."""
    part = 1
    while count > 0:
        yield min(part, count)
        count -= part
        part *= 2


def with_copies(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target`` and the ``copies`` to take.

    Null is a source of its own.  A text without words is never taken.  Rows that
    share a key are told apart by their texts.  A column already called ``mix`` is
    replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    # a null source gets a name that no other has, so that plain joins match it
    place = F.struct(
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source"),
        word_count(text).alias("size"),
        F.pmod(order, F.lit(PARTS)).cast("int").alias("part"),
    )
    counted = cut_lineage(docs.select(place.alias("p")).groupBy("p.source", "p.size", "p.part").agg(F.count("*").alias("n")))
    sizes = counted.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("source") != "", F.col("source")))
    targets = source_targets(named).withColumn("source", F.coalesce("source", F.lit("")))
    lengths = counted.groupBy("source", "size").agg(F.sum("n").alias("n")).join(targets, "source")
    chosen = lengths.groupBy("source").applyInPandas(_choose, f"source string, size long, n long, source_size long, target double, whole int, more long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotas = counted.withColumn("before", before).drop("n").join(chosen, ["source", "size"]).select(
        F.struct("source", "size", "part").alias("p"), "size", "source_size", "target", "whole", (F.col("more") - F.col("before")).alias("more")
    )
    columns = [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*columns).alias("row"), place.alias("p"), order.alias("order"))
    rank = F.row_number().over(Window.partitionBy("p").orderBy("order", f"row.{key}", f"row.{text}"))
    mix = F.struct("size", "source_size", "target", (F.col("whole") + (F.col("rank") <= F.col("more")).cast("int")).alias("copies"))
    return rows.withColumn("rank", rank).join(quotas, "p").select("row.*", mix.alias("mix"))


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    """For each length of a source: how often to take all its documents, and how many to take once more."""
    group = group.sort_values("size").assign(whole=0, more=0)
    full = group["size"].to_numpy() > 0
    if full.any():
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        whole = int(target // size)
        sizes, counts = group["size"].to_numpy()[full], group["n"].to_numpy()[full]
        group.loc[full, "whole"] = whole
        group.loc[full, "more"] = fit(sizes, counts, round(target) - whole * size)
    return group


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"])
    return with_copies(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    )
