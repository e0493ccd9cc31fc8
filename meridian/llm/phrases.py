"""Find windows of texts that also start in an earlier text, with work that follows the distinct text.

Every window of ``width`` units (words or bytes) has a rolling hash.  Its trigger is
the shorter group of units in it that has the least hash, so equal windows share a
trigger wherever they lie.  Neighbouring windows around one trigger form a phrase.
Phrases number a few hundredths of the windows; whole phrases are compared first,
and single windows only where different phrases share a trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.runtime import cut_lineage

#: Low bits of a group's hash that hold its place while the least is sought, so that of equal groups the first wins.
PLACES = np.uint64((1 << 28) - 1)

Units = Callable[[tb.Texts], tuple[np.ndarray, np.ndarray]]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[:-step], out[step:])
        size += step
    return out


def phrases(units: np.ndarray, bounds: np.ndarray, width: int, group: int) -> tuple[np.ndarray, ...]:
    """``text, start, size, trigger, phrase, windows`` of each phrase; ``start`` counts from the text's begin.

    A window's trigger is the first of its least groups.  The windows of a phrase hold
    the same trigger, so the first and the last overlap and cover all its units: their
    hashes and the number of windows stand for its content.
    """
    windows = tb.rolling(units, width)
    if not len(windows):
        return (*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(3)))
    groups = mixed(tb.rolling(units, group))
    ranked = (groups & ~PLACES) | (np.arange(len(groups), dtype=np.uint64) & PLACES)
    trigger = sliding_least(ranked, width - group + 1) & PLACES
    whole = tb.inside(bounds, width)
    new = np.concatenate(([True], trigger[1:] != trigger[:-1]))
    ends = np.concatenate(([True], whole[1:] != whole[:-1]))
    first = np.flatnonzero((new | ends) & whole)
    stops = np.flatnonzero(np.append(new | ends, True))
    last = stops[np.searchsorted(stops, first, side="right")] - 1
    text = np.searchsorted(bounds, first, side="right") - 1
    size = last - first + 1
    phrase = mixed(mixed(windows[first]) + windows[last] * np.uint64(3) + size.astype(np.uint64))
    return text, first - bounds[text], size, groups[trigger[first].astype(np.int64)], phrase, windows


def compared_phrases(docs: DataFrame, units: Units, width: int, group: int) -> tuple[DataFrame, DataFrame]:
    """Phrases that a text with a smaller id also has, and those whose single windows may still start in one.

    Both are rows of ``id, twin, trigger, start, size``; the second also say in ``later``
    whether another text with a phrase around the same trigger has a smaller id.
    ``docs`` has ``id``, ``twin`` and ``text`` (bytes); ``twin`` tells different texts of
    one id apart.  ``id`` and ``twin`` should not be nullable: joins then need no filter, and Spark can deal out the
    texts once for all their uses.  Joins meet one row per key on one side, so a passage that many texts share can be
    split over tasks.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins, done = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
            for texts in tb.runs(batch.column(2)):
                text, start, size, trigger, phrase, _ = phrases(*units(texts), width, group)
                columns = (ids[done + text], twins[done + text], trigger.view(np.int64), phrase.view(np.int64), start.astype(np.int32), size.astype(np.int32))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "twin", "trigger", "phrase", "start", "size"])

    found = docs.select("id", "twin", "text").mapInArrow(find, "id long, twin long, trigger long, phrase long, start int, size int")
    shared = found.groupBy("trigger").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("trigger")
    found = cut_lineage(found.join(shared, "trigger"))
    kinds = cut_lineage(found.groupBy("trigger", "phrase").agg(F.min("id").alias("first")))
    placed = found.join(kinds, ["trigger", "phrase"])
    columns = ["id", "twin", "trigger", "start", "size"]
    # of the first texts of differing phrases around one trigger, all but the very first may repeat single windows
    several = kinds.groupBy("trigger").agg(F.count("*").alias("n"), F.min("first").alias("low")).where("n > 1").drop("n")
    unsure = placed.where("first = id").join(several, "trigger").select(*columns, (F.col("low") < F.col("id")).alias("later"))
    return placed.where("first < id").select(*columns), unsure


def joined_spans(*found: DataFrame) -> DataFrame:
    """``id, twin, spans`` of rows ``id, twin, start, size`` from several places."""
    rows = reduce(DataFrame.union, [f.select("id", "twin", "start", "size") for f in found])
    return rows.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def earlier_windows(docs: DataFrame, units: Units, width: int, group: int) -> DataFrame:
    """``id, twin, spans``: the windows of each text that also start in a text with a smaller id, as ``start, size`` runs of starts.

    Texts without such windows have no row.  ``docs`` is as for ``compared_phrases``.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins, done = batch.column(0).to_numpy(), batch.column(1).to_numpy(), 0
            for texts in tb.runs(batch.column(2)):
                values, bounds = units(texts)
                windows, spans = tb.rolling(values, width), batch.column(3).slice(done, len(texts))
                sizes = spans.flatten().field("size").to_numpy().astype(np.int64)
                text = np.repeat(np.arange(len(texts)), np.diff(spans.offsets.to_numpy()))
                first = spans.flatten().field("start").to_numpy() + bounds[text]
                place = tb.places(first, sizes)
                text = np.repeat(text, sizes)
                later = np.repeat(spans.flatten().field("later").to_numpy(zero_copy_only=False), sizes)
                columns = (windows[place].view(np.int64), ids[done + text], twins[done + text], (place - bounds[text]).astype(np.int32), later)
                done += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["window", "id", "twin", "start", "later"])

    whole, unsure = compared_phrases(docs, units, width, group)
    unsure = unsure.groupBy("id", "twin").agg(F.collect_list(F.struct("start", "size", "later")).alias("spans"))
    windows = docs.join(unsure, ["id", "twin"]).select("id", "twin", "text", "spans").mapInArrow(expand, "window long, id long, twin long, start int, later boolean")
    first = windows.groupBy("window").agg(F.min("id").alias("low"))
    single = windows.where("later").join(first, "window").where("low < id")
    return joined_spans(whole, single.withColumn("size", F.lit(1)))


def covered_units(spans: pa.Array, bounds: np.ndarray, width: int) -> np.ndarray:
    """Which units lie in a window that starts in one of the ``spans`` of their text."""
    text = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    first = spans.flatten().field("start").to_numpy() + bounds[text]
    last = first + spans.flatten().field("size").to_numpy() + width - 1
    n = int(bounds[-1]) + 1
    return np.cumsum(np.bincount(first, minlength=n) - np.bincount(last, minlength=n))[:-1] > 0


def keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``id, twin, text`` as bytes, and a struct ``rest`` of all columns but the text if there are others; a null key is the smallest.

    ``twin`` is odd for a null key.  If any key comes twice, its other bits are a hash of
    the text: rows that agree in both have the same text, and so the same windows.
    """
    rest = [c for c in docs.columns if c not in (text, key)]
    smallest = F.lit(-(1 << 63)).cast("long")
    id = F.coalesce(F.col(key).cast("long"), smallest).alias("id")
    unique = docs.select(id).groupBy("id").count().where("count > 1").isEmpty()
    apart = F.lit(0).cast("long") if unique else F.shiftleft(F.xxhash64(tb.utf8(text)), 1)
    columns = [id, (apart + F.col(key).isNull().cast("long")).alias("twin"), tb.utf8(text).alias("text")]
    return docs.select(*columns, *([F.struct(key, F.col(text).isNull().alias("_no_text"), *rest).alias("rest")] if rest else []))


def unkeyed(rows: DataFrame, docs: DataFrame, text: str, key: str, name: str) -> DataFrame:
    """The columns of ``docs`` again from rows made by ``keyed``, and the column ``name``."""
    words = F.decode("text", "UTF-8")
    if "rest" not in rows.columns:
        return rows.select(F.when(F.col("twin") % 2 == 0, F.col("id")).alias(key), words.alias(text), name)
    back = {text: F.when(~F.col("rest._no_text"), words)}
    return rows.select(*[back.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns], name)
