"""Similar texts by SimHash fingerprints, found through blocks of equal bits.

A fingerprint has 64 bits, cut into six blocks.  Two that differ in at most four bits
have at least two whole blocks in common, so each is put into one bucket for every
two of its blocks, and only fingerprints of one bucket are compared.  A task hands on
as many links as it needs to connect the members of a bucket, never all pairs.

Buckets too large for one task are handled without comparing their members: two
fingerprints differ in at most four bits if, and only if, both are at most two
bits away from a third.  Those that share such a middle are linked, with work in
line with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.operators.components import connected
from meridian.runtime import cut_lineage
from meridian.sources.tables import read_table

GROUP, SEED = 4, 42
DISTANCE = 4
BLOCKS = (11, 11, 11, 11, 10, 10)
#: The members of a bucket up to this size are compared by one task.
BUCKET = 1 << 14
#: Groups of words are hashed and counted this many at a time.
CHUNK = 1 << 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LINKS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def fingerprints(texts: tb.Texts) -> np.ndarray:
    """SimHash of the groups of four words of each text, without regard to the case of A to Z; 0 for no words."""
    starts, ends = tb.word_places(texts)
    sizes, bounds = ends - starts, np.searchsorted(starts, texts.bounds)
    # all words again, each followed by one space
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    joined = np.full(begins[-1], 32, np.uint8)
    solid = ~tb.BLANK[texts.data]
    joined[np.arange(int(solid.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[texts.data[solid]]
    raw = joined.tobytes()

    words = np.diff(bounds)
    count = np.where(words > 0, np.maximum(words - GROUP + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), count)
    first = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + bounds[:-1][text]
    last = np.minimum(first + GROUP, bounds[1:][text])
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(text), CHUNK):
        some = slice(at, at + CHUNK)
        spans = zip(begins[first[some]].tolist(), (begins[last[some]] - 1).tolist())
        hashes = np.array([xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        here, heads = np.unique(text[some], return_index=True)
        ones[here] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _connected(values: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all values which chains of close ones connect, each to the first of its chain."""
    bits, left, out = values.view(np.uint64), np.arange(len(values)), []
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            some, reached = reached[:64], reached[64:]
            close = (np.bitwise_count(bits[left][:, None] ^ bits[some]) <= DISTANCE).any(axis=1)
            out += [(int(values[i]), int(values[first])) for i in left[close]]
            reached += left[close].tolist()
            left = left[~close]
    return out


def _bucket_links(buckets: pa.Array) -> pa.Array:
    ends, values = buckets.offsets.to_numpy(), buckets.flatten().to_numpy()
    starts, sizes = ends[:-1] - ends[0], np.diff(ends)
    # most buckets hold two
    two = starts[sizes == 2]
    close = np.bitwise_count(values[two].view(np.uint64) ^ values[two + 1].view(np.uint64)) <= DISTANCE
    out: list[list[tuple[int, int]]] = [[] for _ in sizes]
    for i, a in zip(np.flatnonzero(sizes == 2)[close].tolist(), two[close].tolist()):
        out[i] = [(int(values[a]), int(values[a + 1]))]
    for i in np.flatnonzero(sizes > 2).tolist():
        out[i] = _connected(values[starts[i] : starts[i] + sizes[i]])
    return pa.array([[{"a": a, "b": b} for a, b in links] for links in out], LINKS)


def _through_middles(crowded: DataFrame) -> DataFrame:
    """``a, b``: links between all values ``f`` that differ in at most four bits, through the values half way."""
    flips = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in combinations(range(64), 2))]
    flips = np.array(flips, np.uint64)

    def middles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 256):
                some = values[start : start + 256]
                middle = (some.view(np.uint64)[:, None] ^ flips).ravel().view(np.int64)
                yield pa.RecordBatch.from_pydict({"middle": middle, "a": np.repeat(some, len(flips))})

    around = crowded.mapInArrow(middles, "middle long, a long")
    first = around.groupBy("middle").agg(F.min("a").alias("b"), F.max("a").alias("most")).where("b < most").drop("most")
    return around.join(first, "middle").where("a != b").select("a", "b").distinct()


def close_links(values: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``a, b``: links that connect all distinct 64-bit values ``f`` which chains of close ones connect.

    Two values are close if they differ in at most four bits.
    """

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        return _bucket_links(buckets)

    lows = np.cumsum((0, *BLOCKS)).tolist()
    blocks = [((1 << size) - 1) << low for low, size in zip(lows, BLOCKS)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.struct(F.lit(i).alias("pair"), F.col("f").bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("bits")) for i, (a, b) in enumerate(combinations(blocks, 2))]
    placed = values.select("f", F.explode(F.array(*keys)).alias("key")).select("f", "key.pair", "key.bits")
    sizes = placed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    placed = cut_lineage(placed.join(sizes, ["pair", "bits"]))
    small = placed.where(F.col("n") <= bucket).groupBy("pair", "bits").agg(F.collect_list("f").alias("members"))
    found = small.select(F.explode(links("members")).alias("link")).select("link.a", "link.b")
    crowded = cut_lineage(placed.where(F.col("n") > bucket).select("f").distinct())
    return found if crowded.isEmpty() else found.union(_through_middles(crowded))


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", bucket: int = BUCKET) -> DataFrame:
    """``id, fingerprint, component_id`` for every row: texts whose fingerprints chains of close ones connect share a component.

    ``fingerprint`` is a 64-bit integer.  Words are runs of anything but ASCII white
    space.  A text of fewer than four words has the hash of all its words; one that is null or
    has no words has the fingerprint 0, which is linked like any other.
    ``component_id`` is the smallest key in the component; a null key names none, unless
    there is no other.
    """

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        return tb.per_run(column, lambda texts: pa.array(fingerprints(texts).view(np.int64)), pa.int64())

    rows = cut_lineage(docs.select(F.col(key).alias("id"), fingerprint.asNondeterministic()(tb.utf8(text)).alias("f")))
    first = rows.groupBy("f").agg(F.min("id").alias("low"))
    classes = connected(close_links(first.select("f"), bucket)).withColumnRenamed("node", "f")
    placed = cut_lineage(first.join(classes, "f", "left").withColumn("component", F.coalesce("component", "f")))
    named = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    return rows.join(placed.join(named, "component").select("f", "component_id"), "f").select("id", F.col("f").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document in hexadecimal digits, and its component of similar ones."""
    found = similar_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
