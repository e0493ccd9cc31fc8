"""Near copies by Order MinHash, with candidates verified by banded alignment.

A sketch of a text holds, for each of several hash functions, the two smallest of
its occurrence-labelled groups of five words, in text order.  Texts share such a
pair with a probability that follows their edit similarity, since both the groups
and their order must agree.  Each text is compared with the smallest of those that
share a pair with it.  Then texts of different classes are compared if they have as
many pairs in common as near copies have; texts that share just a passage have fewer.
They are linked if their words align with few enough edits.  Linked texts form classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.operators.components import connected
from meridian.runtime import cut_lineage
from meridian.sources.tables import read_table

GROUP = 5
FUNCTIONS = 48
#: Every text meets the first of those with the same key for this many of the functions.
FIRST_KEYS = 24
SIMILARITY = 0.8
#: Texts that both have 0.8 of their groups in the other one agree in 21 of their keys on average, and in 12 nearly always.
IN_COMMON = 12
#: Words are counted by this many values of their hash, to tell unlike texts apart without their words.
KINDS = 512
#: Texts of a bucket are compared in blocks of about this many.
BLOCK = 1000
SKETCH = pa.struct([("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])
PROFILE = pa.struct([("size", pa.int64()), ("counts", pa.binary())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def sketches(texts: tb.Texts) -> pa.Array:
    """Digest of the words of each text, and its Order MinHash keys: none below ``GROUP`` words."""
    found = tb.words(texts)
    words = tb.hashes(found.distinct)[found.index]
    digests = [xxhash.xxh3_128_digest(words[a:b].tobytes()) if b > a else None for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    places = np.flatnonzero(tb.inside(found.bounds, GROUP))
    groups = tb.rolling(words, GROUP)[places]
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))[places]
    # number the occurrences of a group within its text, so that a repeated group counts as several
    own = _mixed(groups + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.concatenate(([True], own[order][1:] != own[order][:-1])) if len(own) else np.zeros(0, bool)
    number = np.arange(len(own)) - np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
    labelled = groups.copy()
    labelled[order] += number.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(text)))
    keys = np.zeros((len(starts), FUNCTIONS), np.uint64)
    for f in range(FUNCTIONS if len(starts) else 0):
        values = _mixed(labelled ^ np.uint64((f + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        firsts = []
        for _ in range(2):
            least = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(least, sizes))
            at = at[np.searchsorted(at, starts)]
            values[at] = np.uint64(2**64 - 1)
            firsts.append(at)
        first, second = np.minimum(*firsts), np.maximum(*firsts)
        keys[:, f] = _mixed(_mixed(groups[first]) + groups[second] * np.uint64(3) + np.uint64(f))
    counts = np.zeros(len(texts), np.int64)
    counts[text[starts]] = FUNCTIONS
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), lists], fields=list(SKETCH))


def edit_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Fewest edits between both word sequences of each pair along paths within ``band`` places of the diagonal.

    All pairs advance together, a word at a time.  A result of at most ``band`` is
    the true edit distance; any other is an upper bound.
    """
    n, m = (np.array([len(x[side]) for x in pairs]) for side in (0, 1))
    left = np.zeros((int(n.max()), len(pairs)), np.uint64)
    right = np.ones((len(pairs), int(n.max()) + 2 * band + 2), np.uint64)
    for i, (a, b) in enumerate(pairs):
        left[: len(a), i] = a | np.uint64(2)
        right[i, band + 1 : band + 1 + len(b)] = (b | np.uint64(2))[: right.shape[1] - band - 1]
    steps, far = np.arange(2 * band + 1, dtype=np.int32), np.int32(1 << 29)
    cost = np.broadcast_to(np.where(steps >= band, steps - band, far), (len(pairs), len(steps))).astype(np.int32)
    end, out = m - n + band, np.full(len(pairs), far)
    reached = (end >= 0) & (end <= 2 * band)
    for i in range(int(n.max()) + 1):
        if i:
            cost += right[:, i : i + len(steps)] != left[i - 1][:, None]
            np.minimum(cost[:, :-1], old[:, 1:] + 1, out=cost[:, :-1])
            cost = np.minimum.accumulate(cost - steps, axis=1) + steps
            if i < band:
                cost[:, : band - i] = far
        done = np.flatnonzero(reached & (n == i))
        out[done] = cost[done, end[done]]
        old = cost.copy()
    return out


def _may_align(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether both have enough words in common, in any order."""
    need = similarity * max(len(a), len(b))
    if not len(a) or min(len(a), len(b)) < need:
        return False
    _, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    size = int(place.max()) + 1
    return np.minimum(np.bincount(place[: len(a)], minlength=size), np.bincount(place[len(a) :], minlength=size)).sum() >= need


def aligned(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether the edits between the words of each pair are at most 1 - ``similarity`` of the longer one."""
    out = np.zeros(len(pairs), bool)
    allowed = np.array([int((1 - similarity) * max(len(a), len(b)) + 1e-9) for a, b in pairs])
    left, band = [i for i, (a, b) in enumerate(pairs) if _may_align(a, b, similarity)], 16
    while left:
        left.sort(key=lambda i: len(pairs[i][0]))
        again = []
        for start in range(0, len(left), 64):
            some = np.array(left[start : start + 64])
            found = edit_distances([pairs[i] for i in some], band)
            out[some] = found <= allowed[some]
            again += some[~out[some] & (allowed[some] > band)].tolist()
        left, band = again, band * 4
    return out


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs (a, b)`` whose texts align."""

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        sides = []
        for column in (one, other):
            sides.append([])
            for run in tb.runs(column):
                found = tb.words(run)
                words = tb.hashes(found.distinct)[found.index]
                sides[-1] += np.split(words, found.bounds[1:-1])
        return pa.array(aligned(list(zip(*sides))))

    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")


def _to_first(buckets: DataFrame) -> DataFrame:
    """``bucket, place, a, b``: each text ``a`` of a bucket with the bucket's first text ``b``."""
    first = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
    return buckets.join(first, "bucket").where("id > b").select("bucket", "place", F.col("id").alias("a"), "b")


def profiles(texts: tb.Texts) -> pa.Array:
    """Number of words of each text, and how many have each of ``KINDS`` hash values, up to 255."""
    found = tb.words(texts)
    kinds = (tb.hashes(found.distinct) % np.uint64(KINDS)).astype(np.int64)[found.index]
    sizes = np.diff(found.bounds)
    counts = np.bincount(np.repeat(np.arange(len(texts)), sizes) * KINDS + kinds, minlength=len(texts) * KINDS)
    packed = tb.binaries(np.minimum(counts, 255).astype(np.uint8), np.arange(len(texts) + 1) * KINDS)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), packed], fields=list(PROFILE))


def _close(group: pa.Table, nearest: bool) -> pa.Table:
    """``a, b, apart``: texts asked for and others of another class with enough keys in common whose profiles allow them to align.

    An edit changes at most two counts by one, so profiles leave out no pair that aligns.
    With ``nearest`` each text asked for is given just the one whose profile is most like its own.
    """
    group = group.combine_chunks().sort_by("size")
    size, asked = group["size"].to_numpy(), group["asked"].to_numpy()
    _, kind = np.unique(group["class_id"].to_numpy(), return_inverse=True)
    counts = np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint8).reshape(-1, KINDS)
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(-1, FUNCTIONS)
    others = np.flatnonzero(~asked)
    size_b, kind_b, counts_b, keys_b = size[others], kind[others], counts[others], keys[others]
    found = [(np.zeros(0, np.int64),) * 3]
    for a in np.flatnonzero(asked):
        low, high = np.searchsorted(size_b, [int(SIMILARITY * size[a]), int(size[a] / SIMILARITY) + 2])
        b = low + np.flatnonzero((kind_b[low:high] != kind[a]) & ((keys_b[low:high] == keys[a]).sum(axis=1) >= IN_COMMON))
        apart = (np.maximum(counts_b[b], counts[a]) - np.minimum(counts_b[b], counts[a])).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart <= 2 * ((1 - SIMILARITY) * np.maximum(size_b[b], size[a]) + 1e-9).astype(np.int64))
        near = near[np.argsort(apart[near], kind="stable")[:1]] if nearest else near
        found.append((np.full(len(near), a), others[b[near]], apart[near]))
    a, b, apart = map(np.concatenate, zip(*found))
    return pa.table({"a": group["id"].take(pa.array(a)), "b": group["id"].take(pa.array(b)), "apart": apart})


def _across_classes(sketched: DataFrame, classes: DataFrame, nearest: bool) -> DataFrame:
    """``a, b``: pairs of no common class that have ``IN_COMMON`` keys in common, but for those whose profiles rule out that they align.

    A bucket takes two neighbouring keys of a text together, so texts with few keys in
    common rarely meet.  The texts outside a bucket's largest class are compared with
    all its texts, so a large class costs no pairs within itself.  With ``nearest`` each
    text is paired with the most similar one only.
    """
    two = lambda i: F.xxhash64(F.lit(i), F.get("keys", F.lit(i)), F.get("keys", F.lit((i + 1) % FUNCTIONS)))
    buckets = sketched.select("id", F.explode(F.array(*[two(i) for i in range(FUNCTIONS)])).alias("bucket"))
    placed = buckets.join(classes, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("component", "id").alias("class_id"))
    held = placed.groupBy("bucket", "class_id").agg(F.count("*").alias("n")).groupBy("bucket")
    mixed = held.agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("most < n")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    mixed = mixed.select("bucket", "main", blocks(F.col("n") - F.col("most")).alias("rows"), blocks(F.col("n")).alias("columns"))
    placed = cut_lineage(placed.join(mixed, "bucket"))
    placed = placed.join(sketched, "id")
    own, every = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["bucket", "id", "class_id", "size", "counts", "keys"]
    asked = placed.where("class_id != main").select(*columns, F.lit(True).alias("asked"), own("rows").alias("i"), every("columns").alias("j"))
    others = placed.select(*columns, F.lit(False).alias("asked"), every("rows").alias("i"), own("columns").alias("j"))
    kind = buckets.schema["id"].dataType.simpleString()
    groups = asked.union(others).groupBy("bucket", "i", "j")
    pairs = groups.applyInArrow(lambda group: _close(group, nearest), f"a {kind}, b {kind}, apart long")
    if nearest:
        pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def copy_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, class_id`` for every key: the smallest key among the texts that it is a copy or near copy of.

    Two texts are near copies if at least 0.8 of the longer one's words stay in
    place under the best alignment.  Texts with the same words are copies, whatever
    the white space.  A text that is null or has no words is alone.  Rows that
    share a key share a class.
    """

    @F.arrow_udf("digest binary, keys array<long>")
    def sketch(column: pa.Array) -> pa.Array:
        return tb.per_run(column, sketches, SKETCH)

    @F.arrow_udf("size long, counts binary")
    def profile(column: pa.Array) -> pa.Array:
        return tb.per_run(column, profiles, PROFILE)

    rows = docs.select(F.col(key).alias("id"), sketch.asNondeterministic()(tb.utf8(text)).alias("s")).select("id", "s.digest", "s.keys")
    rows = cut_lineage(rows.where("digest is not null"))
    # equal texts are compared once, through the first of them
    rows = cut_lineage(rows.join(rows.groupBy("digest").agg(F.min("id").alias("first")), "digest"))
    firsts = rows.where("id = first").select("id", "keys")

    near = cut_lineage(_to_first(firsts.select("id", F.posexplode(F.slice("keys", 1, FIRST_KEYS)).alias("place", "bucket"))))
    texts = docs.select(F.col(key).alias("id"), tb.utf8(text).alias("text"))
    texts = cut_lineage(texts.join(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"))
    compared = near.select("a", "b").distinct()
    links = cut_lineage(_verified(compared, texts))
    # a text that isn't like the first of its bucket may be like any other
    sketched = cut_lineage(firsts.join(texts.select("id", profile.asNondeterministic()("text").alias("p")), "id").select("id", "keys", "p.size", "p.counts"))
    # the most similar ones go first: most of the other pairs are in one class then
    for nearest in (True, True, False):
        pairs = cut_lineage(_across_classes(sketched, connected(links), nearest).join(compared, ["a", "b"], "left_anti"))
        compared, links = compared.union(pairs), cut_lineage(links.union(_verified(pairs, texts)))
    copies = rows.where("id != first").select("id", "first")
    classes = connected(links.union(copies))
    return docs.select(F.col(key).alias("id")).join(classes, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("class_id"))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of copies and near copies of every document, named by its smallest id."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return copy_classes(docs).select(F.col("id").alias("doc_id"), "class_id")
