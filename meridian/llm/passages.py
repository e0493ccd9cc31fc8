"""Remove passages of words that an earlier document also has.

Every window of 50 words has a Rabin-Karp hash, and Spark counts in which documents
it starts.  Windows that repeat an earlier document merge into the longest runs of
words to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.llm.phrases import covered_units, earlier_windows, keyed, unkeyed
from meridian.sources.tables import read_table

WIDTH = 50
GROUP = 8
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
RESULT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(SPAN))])


def _word_hashes(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    found = tb.words(texts)
    return tb.hashes(found.distinct)[found.index], found.bounds


def _byte_spans(texts: tb.Texts, gone: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each text from the first to the last word of every run of words that are ``gone``."""
    starts, ends = tb.word_places(texts)
    filled = np.diff(bounds) > 0
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first, last = gone.copy(), gone.copy()
    first[1:] &= ~gone[:-1]
    last[:-1] &= ~gone[1:]
    first[heads], last[tails] = gone[heads], gone[tails]
    begin = texts.bounds[np.searchsorted(bounds, np.flatnonzero(first), side="right") - 1]
    sides = [pa.array(x - begin, pa.int32()) for x in (starts[first], ends[last])]
    offsets = np.concatenate(([0], np.cumsum(first)))[bounds]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(sides, fields=list(SPAN)))


def outside(text: str, spans: str) -> Column:
    """The text without the bytes in ``spans``; all else stays as it is, white space too."""
    starts = F.concat(F.array(F.lit(0)), F.col(f"{spans}.end"))
    ends = F.concat(F.col(f"{spans}.start"), F.array(F.octet_length(text)))
    part = lambda start, end: F.substring(F.col(text).cast("binary"), start + 1, end - start).cast("string")
    return F.array_join(F.zip_with(starts, ends, part), "")


def without_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", name: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``n_removed``, ``kept`` and ``spans``.

    ``kept`` has the words left, joined by spaces; ``spans`` says from which byte to which
    the original text loses words, for ``outside`` to cut.

    A word goes if a window of 50 words around it also starts in a row with a
    smaller key.  Windows are judged on the input, not on what is left.  A null text
    has no words.  A column already called ``name`` is replaced.  A null key counts as
    the smallest.  Rows may share a key; neither comes before the other.
    """
    base = keyed(docs.drop(name), text, key)
    repeats = earlier_windows(base, _word_hashes, WIDTH, GROUP)

    @F.arrow_udf("n_words long, n_removed long, kept binary, spans array<struct<start:int,end:int>>")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        done, out = 0, []
        for texts in tb.runs(column):
            found = tb.words(texts)
            gone = covered_units(spans.slice(done, len(texts)), found.bounds, WIDTH)
            done += len(texts)
            # a word and the space before it, but for the first word kept of each text
            parts = [b" " + x for x in found.distinct.to_pylist()]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in parts], dtype=np.int64)))
            raw, places = tb.spread(np.frombuffer(b"".join(parts), np.uint8), ends, found.index[~gone])
            left = np.concatenate(([0], np.cumsum(~gone)))[found.bounds]
            kept = [x[1:] for x in tb.binaries(raw, places[left]).to_pylist()]
            columns = (np.diff(found.bounds), tb.sums(gone, found.bounds), kept)
            arrays = [*(pa.array(c, f.type) for c, f in zip(columns, RESULT)), _byte_spans(texts, gone, found.bounds)]
            out.append(pa.StructArray.from_arrays(arrays, fields=list(RESULT)))
        return pa.concat_arrays(out) if out else pa.array([], RESULT)

    none = F.array().cast("array<struct<start:int,size:int>>")
    joined = base.join(repeats, ["id", "twin"], "left").withColumn(name, cut("text", F.coalesce("spans", none)))
    return unkeyed(joined, docs.drop(name), text, key, name)


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many go as part of a passage of an earlier one, and a digest of the rest."""
    cut = without_passages(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
