"""Remove long byte strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks trigger places that depend on the text around them alone, and
triggers cut every text into phrases, so a copied stretch gives the same phrases
wherever it lies.  Equal phrases are one entry of a dictionary with its first
occurrence.  Entries that share a trigger but differ may still have strings in common.
The suffixes of these entries are sorted, and equal neighbours in that order are
repeats.  Where very many entries share a trigger, those parts of them are kept that have
most of their bytes in common with another, and only their strings are compared one by one.
A repeat within one document is found by the task that holds the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.llm.phrases import compared_phrases, covered_units, joined_spans, keyed, mixed, phrases, unkeyed
from meridian.runtime import cut_lineage
from meridian.sources.tables import read_table

WIDTH = 100
GROUP = 24
#: Suffixes are sorted by one task for all entries around a trigger, up to this many; beyond it strings are dealt out one by one.
CROWD = 2000
#: Up to this many neighbouring strings around a trigger are looked up by the bytes that all of them share.
PART = 16
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
RESULT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _byte_hashes(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_HASHES[texts.data], texts.bounds


def _own_repeats(texts: tb.Texts) -> np.ndarray:
    """Which bytes lie in a string that also starts earlier in the same text."""
    text, start, size, trigger, _, windows = phrases(*_byte_hashes(texts), WIDTH, GROUP)
    # only strings of phrases whose trigger comes twice in the text can repeat
    key = mixed(trigger + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1) if len(key) else np.zeros(0, int)
    first, size, text = (start + texts.bounds[text])[again], size[again], text[again]
    place = tb.places(first, size)
    value = mixed(windows[place] + np.repeat(text, size).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) if len(place) else np.zeros(0, np.uint64)
    order = np.argsort(value, kind="stable")
    later = order[1:][value[order][1:] == value[order][:-1]] if len(order) else order
    hit = np.zeros(max(1, len(texts.data)), bool)
    hit[place[later]] = True
    return tb.covered(hit, WIDTH, len(texts.data))


def _starts(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all entries, where each of their strings starts in them, and the entry it belongs to."""
    column = entries.column("data").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    sizes = np.diff(bounds) - WIDTH + 1
    return np.frombuffer(column.buffers()[2], np.uint8), tb.places(bounds[:-1], sizes), np.repeat(np.arange(len(column)), sizes)


def _sorted_repeats(entries: pa.RecordBatch) -> pa.RecordBatch:
    """``id, twin, start, size``: runs of strings that an entry with a smaller id also has, from the order of all suffixes."""
    entries = entries.take(pa.array(np.argsort(entries.column("id").to_numpy(), kind="stable")))
    data, place, entry = _starts(entries)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[place].view(f"S{WIDTH}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    head = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    ids = entries.column("id").to_numpy()
    repeated = np.zeros(len(place), bool)
    # equal strings keep the order of their ids, so the first of them has the least
    repeated[order] = ids[entry[order]] > ids[entry[order[head]]][np.cumsum(head) - 1]
    new = np.concatenate(([True], entry[1:] != entry[:-1]))
    begin = np.flatnonzero(repeated & (new | ~np.concatenate(([False], repeated[:-1]))))
    stop = np.flatnonzero(repeated & np.append(new[1:] | ~repeated[1:], True))
    of = entry[begin]
    start = entries.column("start").to_numpy()[of] + begin - np.searchsorted(entry, of)
    columns = (ids[of], entries.column("twin").to_numpy()[of], start.astype(np.int32), (stop - begin + 1).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "twin", "start", "size"])


def _by_trigger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of entries that come in the order of their triggers; those of one trigger stay together."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        triggers = rest.column("trigger").to_numpy()
        last = int(np.searchsorted(triggers, triggers[-1]))
        if last:
            yield _sorted_repeats(rest.slice(0, last))
            rest = rest.slice(last)
    if rest is not None:
        yield _sorted_repeats(rest)


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, id, twin, start, data``: the strings of the entries, dealt by how far into them the trigger lies.

    ``part`` is a hash of the bytes that all strings at these distances have in common,
    so equal strings have equal parts.
    """
    for batch in batches:
        if not len(batch):
            continue
        data, place, entry = _starts(batch)
        groups = mixed(tb.rolling(BYTE_HASHES[data], GROUP))
        # the trigger is the first such group behind the last string's start, and within the first string
        sizes = np.bincount(entry, minlength=len(batch))
        first = place[np.cumsum(sizes) - sizes]
        near = tb.places(first + sizes - 1, WIDTH - GROUP - sizes + 2)
        of = np.repeat(np.arange(len(batch)), WIDTH - GROUP - sizes + 2)
        hit = np.flatnonzero(groups[near] == batch.column("trigger").to_numpy().view(np.uint64)[of])
        trigger = near[hit[np.searchsorted(of[hit], np.arange(len(batch)))]]
        kind = (trigger[entry] - place) // PART
        new = np.flatnonzero(np.concatenate(([True], (entry[1:] != entry[:-1]) | (kind[1:] != kind[:-1]))))
        of, kind = entry[new], kind[new]
        common = tb.rolling(BYTE_HASHES[data], WIDTH + 1 - PART)[trigger[of] - kind * PART]
        part = mixed(common + kind.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        start = batch.column("start").to_numpy()[of] + place[new] - first[of]
        lengths = np.diff(np.append(new, len(place))) + WIDTH - 1
        strings = tb.binaries(data[tb.places(place[new], lengths)], np.concatenate(([0], np.cumsum(lengths))))
        columns = (part, batch.column("id").to_numpy()[of], batch.column("twin").to_numpy()[of], start.astype(np.int32), strings)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "id", "twin", "start", "data"])


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every string of the parts."""
    for batch in batches:
        if not len(batch):
            continue
        data, place, entry = _starts(batch)
        start = batch.column("start").to_numpy()[entry] + np.arange(len(entry)) - np.searchsorted(entry, entry)
        columns = [batch.column(c).to_numpy()[entry] for c in ("part", "id", "twin")]
        hashed = tb.rolling(BYTE_HASHES[data], WIDTH)[place].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, hashed, start.astype(np.int32))], names=["part", "id", "twin", "string", "start"])


def earlier_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``id, twin, spans``: strings of each text that also start in a text with a smaller id, as ``start, size`` runs of starts."""
    whole, unsure = compared_phrases(docs, _byte_hashes, WIDTH, GROUP)
    unsure = cut_lineage(unsure)
    crowded = cut_lineage(unsure.groupBy("trigger").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("trigger"))
    data = F.substring(F.col("text"), F.col("start") + 1, F.col("size") + (WIDTH - 1)).alias("data")

    def entries(kind: str) -> DataFrame:
        # both kinds, and the caller's join of the spans, use the same shuffled texts
        return docs.join(unsure.join(crowded, "trigger", kind), ["id", "twin"]).select("trigger", "id", "twin", "start", data)

    few = entries("left_anti").repartition("trigger").sortWithinPartitions("trigger")
    few = few.mapInArrow(_by_trigger, "id long, twin long, start int, size int")
    parts = entries("left_semi").mapInArrow(_shared_parts, "part long, id long, twin long, start int, data binary")
    shared = parts.groupBy("part").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("part")
    strings = parts.join(shared, "part").mapInArrow(_string_hashes, "part long, id long, twin long, string long, start int")
    first = strings.groupBy("part", "string").agg(F.min("id").alias("low"))
    many = strings.join(first, ["part", "string"]).where("low < id").withColumn("size", F.lit(1))
    return joined_spans(whole, few, many)


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", name: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if a string of 100 bytes around it also starts earlier: in a row with
    a smaller key, or before it in the same text.  Strings are judged on the input.
    A null text is empty.  A column already called ``name`` is replaced.  A null
    key counts as the smallest.  Rows may share a key; neither comes before the other.
    """
    base = keyed(docs.drop(name), text, key)
    repeats = earlier_strings(base)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        done, out = 0, []
        for texts in tb.runs(column):
            gone = covered_units(spans.slice(done, len(texts)), texts.bounds, WIDTH) | _own_repeats(texts)
            done += len(texts)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[heads] = gone[heads]
            left = np.concatenate(([0], np.cumsum(~gone)))[texts.bounds]
            columns = (np.diff(texts.bounds), tb.sums(gone, texts.bounds), tb.sums(begins, texts.bounds), tb.binaries(texts.data[~gone], left))
            out.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT)))
        return pa.concat_arrays(out) if out else pa.array([], RESULT)

    none = F.array().cast("array<struct<start:int,size:int>>")
    joined = base.join(repeats, ["id", "twin"], "left").withColumn(name, cut("text", F.coalesce("spans", none)))
    return unkeyed(joined, docs.drop(name), text, key, name)


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document, how many go as part of a string that occurs earlier, and a digest of the rest."""
    cut = without_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
