"""Token files: compressed token ids of documents in order, with fast access to single documents.

A file set is a Parquet table of blocks and a table with one Zstandard dictionary.
A block holds neighbouring documents: their ids, token counts, the end of each
compressed frame, and the frames.  Every document is a frame of its own, packed
with the shared dictionary, so a short document is read by unpacking its few bytes
alone and still packs well.  Blocks name the hash of their dictionary.  Spark's
writer commits the files, so a lost or repeated task leaves no part behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm import textbatch as tb
from meridian.runtime import scratch_path
from meridian.sources.tables import read_table

BLOCK_BYTES = 2 << 20
BLOCKS = (
    "shard int, block int, n_tokens long, dictionary long, width int, "
    "doc_ids array<long>, counts array<long>, frame_ends array<long>, frames binary"
)


class Encoder:
    """The tokenizers library behind a memory of text parts met before."""

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character stands for each byte
            self.sizes[i] = len(token)
        self.memo = tb.Memo(self.parts)

    def ids(self, text: str) -> np.ndarray:
        # the form for batches can leave out where each token lies, which takes a third of the time
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part; words and marks go to the library many at a time, a line each, which is faster.

        A line break before a word, or before a space and a word, is always split off
        as a token of its own, which is taken out again.
        """
        texts = [x.decode() for x in parts]
        plain = [i for i, x in enumerate(texts) if not (x[-1].isspace() or x.removeprefix(" ")[0].isspace())]
        out: list[bytes | None] = [None] * len(parts)
        for start in range(0, len(plain), 200):
            group = plain[start : start + 200]
            ids = self.ids("\n".join([texts[i] for i in group]) + "\n")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(parts[i]) + 1 for i in group])) + 1
            raw, bounds = ids.tobytes(), [0, *(ends * 4).tolist()]
            for i, a, b in zip(group, bounds, bounds[1:]):
                out[i] = raw[a : b - 4]
        return [self.ids(x).tobytes() if found is None else found for x, found in zip(texts, out)]


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> Encoder:
    return Encoder(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: bytes, text: str, key: str, n_documents: int = 1000, ids_each: int = 4096, size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary from about ``n_documents`` documents, chosen by a hash of their key.

    The sample is bounded: each of its documents gives at most ``ids_each`` ids.
    Where the sample is too small to train on, its ids themselves are the dictionary.
    """
    share = n_documents / max(1, docs.count())
    chosen = docs.where(F.coalesce(F.pmod(F.xxhash64(key), F.lit(1 << 20)), F.lit(0)) <= int(share * (1 << 20)))

    @F.arrow_udf("binary")
    def sample(column: pa.Array) -> pa.Array:
        e = encoder(tokenizer)
        return pa.array([e.ids(x.decode())[:ids_each].astype(f"<u{e.width}").tobytes() for x in column.to_pylist()], pa.binary())

    samples = [bytes(r[0]) for r in chosen.select(F.xxhash64(key).alias("h"), tb.utf8(text).alias("t")).select(sample("t"), "h").orderBy("h").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 2, text: str = "text", key: str = "doc_id") -> None:
    """Encode every whole text, add ``end_id``, and write the ids under ``path`` in order of ``key``.

    A null text is empty and holds the end id alone.  Rows with the same key stay
    apart, in the order of their texts.  ``path`` must not exist yet.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), tb.utf8(text).alias("text"))
    shared = train_dictionary(docs, tokenizer, "text", "key")
    digest = int(np.uint64(xxhash.xxh64_intdigest(shared)).astype(np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, shard, block = encoder(tokenizer), TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared), write_content_size=True)
        for batch in batches:
            keys, done = batch.column(0).to_pylist(), 0
            for texts in tb.runs(batch.column(1), BLOCK_BYTES):
                ids, bounds = tb.encode_texts(texts, e.memo)
                ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{e.width}")
                bounds = bounds + np.arange(len(bounds))
                frames = [packer.compress(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                row = {
                    "shard": shard, "block": block, "n_tokens": len(ids), "dictionary": digest, "width": e.width,
                    "doc_ids": keys[done : done + len(texts)], "counts": np.diff(bounds).tolist(),
                    "frame_ends": np.cumsum([len(x) for x in frames]).tolist(), "frames": b"".join(frames),
                }
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)
                done, block = done + len(texts), block + 1

    docs.sparkSession.createDataFrame([(digest, shared)], "hash long, data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = docs.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("dictionary", pa.int64()), ("width", pa.int32())]
    + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "counts", "frame_ends")]
    + [("frames", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a file set: id, place (``shard``, ``block``, ``offset`` in tokens) and little-endian 32-bit ``ids``.

    With ``doc_ids`` only the frames of those documents are unpacked.
    """
    dictionaries = {r["hash"]: bytes(r["data"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpackers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for h, d in dictionaries.items()}
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            frames, ends = memoryview(row["frames"]), [0, *row["frame_ends"]]
            offsets = np.concatenate(([0], np.cumsum(row["counts"]))).tolist()
            take = [i for i, x in enumerate(row["doc_ids"]) if wanted is None or x in wanted]
            unpacker, kind = unpackers[row["dictionary"]], f"<u{row['width']}"
            ids = [np.frombuffer(unpacker.decompress(frames[ends[i] : ends[i + 1]]), kind).astype("<u4").tobytes() for i in take]
            n = len(take)
            columns = [[row["doc_ids"][i] for i in take], [row["shard"]] * n, [row["block"]] * n, [offsets[i] for i in take], ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, DOCUMENT_SCHEMA)], schema=DOCUMENT_SCHEMA)

    blocks = spark.read.parquet(f"{path}/blocks")
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in sorted(wanted)])))
    return blocks.mapInArrow(unpack, "doc_id long, shard int, block int, offset long, ids binary")


DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("ids", pa.binary())])


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of tokens before each block: first summed per shard, then within each shard."""
    blocks = spark.read.parquet(f"{path}/blocks").select("shard", "block", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select("shard", before(Window.orderBy("shard")).alias("before"))
    own = blocks.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("within"))
    return own.join(shards, "shard").select("shard", "block", (F.col("before") + F.col("within")).alias("block_start"))


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, file: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, size and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        tokenizer = f.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer)
    found = read_token_files(spark, path).select(
        "doc_id", "shard", "block", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    placed = found.join(block_starts(spark, path), ["shard", "block"])
    return placed.select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
