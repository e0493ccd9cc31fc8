"""SimHash fingerprints and components against plain versions."""

import os
import re

import numpy as np
import pytest
import xxhash

from meridian.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    groups = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in groups]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, values):
    close = np.bitwise_count(np.array(values, np.uint64)[:, None] ^ np.array(values, np.uint64)) <= 4
    label, old = np.array(ids), None
    while old is None or (label != old).any():
        old, label = label, np.array([label[row].min() for row in close])
    return label.tolist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_a_plain_version(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    values = [plain_fingerprint(r.text) for r in docs]
    want = sorted(zip([r.doc_id for r in docs], [f"{x:016x}" for x in values], plain_components([r.doc_id for r in docs], values)))
    assert sorted(map(tuple, fingerprints.similar_documents(spark, base).collect())) == want


def test_odd_texts(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("quality", "f").withColumnRenamed("size", "component_id")
    rows = docs.select("doc_id", "text").collect()
    values = [plain_fingerprint(r.text) for r in rows]
    got = fingerprints.similar_texts(docs).collect()
    want = zip([r.doc_id for r in rows], values, plain_components([r.doc_id for r in rows], values))
    assert sorted((r[0], r[1] % 2**64, r[2]) for r in got) == sorted(want)


@pytest.mark.parametrize("bucket", [fingerprints.BUCKET, 8])
def test_links_of_crowded_values_connect_what_all_pairs_connect(spark, bucket):
    """Chains of values that differ in few bits, many of them around one value; small buckets take the way through middles."""
    rng = np.random.default_rng(4)
    flipped = lambda x, n: x ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64))
    values = [np.uint64(rng.integers(0, 2**63)) for _ in range(60)]
    values += [flipped(values[0], n) for n in rng.integers(1, 9, 150)]
    for _ in range(90):
        values.append(flipped(values[rng.integers(40, len(values))], int(rng.integers(3, 6))))
    values = sorted({int(x) - (1 << 64 if x >> np.uint64(63) else 0) for x in values})
    links = fingerprints.close_links(spark.createDataFrame([(x,) for x in values], "f long"), bucket).collect()
    assert all((a ^ b) % 2**64 for a, b in links) and len(links) < 60 * len(values)
    root = {x: x for x in values}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(top(a), top(b))] = min(top(a), top(b))
    assert [top(x) for x in values] == plain_components(values, [x % 2**64 for x in values])


def test_null_keys_and_empty_tables(spark):
    rows = [(None, "one two three four five"), (3, "ONE  two three\tfour five"), (None, None), (5, None), (None, "alone")]
    got = fingerprints.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r[0]), str(r[2])) for r in got) == [("3", "3"), ("5", "5"), ("None", "3"), ("None", "5"), ("None", "None")]
    assert fingerprints.similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
