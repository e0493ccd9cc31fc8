"""Token counts of a sentence-piece vocabulary by merging whole arrays of symbols at once.

Every distinct pre-token of a batch is a row of a ragged array of symbol ids.  In
each step every row finds its lowest-ranked neighbouring pair and merges all its
occurrences, so a step handles all pre-tokens together.  What is left in a row is
its token count; a character that the vocabulary lacks counts as its bytes.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.sources.tables import read_table

SPACE = "▁"
#: A pre-token starts at one of these after something else; a carriage return may end a piece of code.
CUTS = "\t\n\v\f "
NONE = np.iinfo(np.int64).max


class MergeTable:
    """Ranks of the symbol pairs of a BPE vocabulary with byte fallback.

    Two neighbouring symbols merge if their joined string is a piece; the piece
    with the highest score goes first.  Characters outside the vocabulary get ids
    of their own that take part in no merge.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = pieces.get_piece_size()
        usable = [i for i in range(n) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        names = {pieces.id_to_piece(i): i for i in usable}
        if any(c in name[1:].lstrip(SPACE) for name in names for c in CUTS + SPACE):
            raise ValueError("a piece runs across the end of a pre-token")
        self.size = n
        # id of each character, and the tokens beyond one that it takes as bytes if the vocabulary lacks it
        self.character = np.full(0x110000, n, np.int32)
        self.extra = np.zeros(0x110000, np.int8)
        self.extra[0x80:], self.extra[0x800:], self.extra[0x10000:] = 1, 2, 3
        for c in [name for name in names if len(name) == 1]:
            self.character[ord(c)], self.extra[ord(c)] = names[c], 0
        self.character[ord(" ")] = self.character[ord(SPACE)]
        order = sorted(usable, key=lambda i: -pieces.get_score(i))
        pairs = {}
        for rank, i in enumerate(order):
            name = pieces.id_to_piece(i)
            for cut in range(1, len(name)):
                if name[:cut] in names and name[cut:] in names:
                    pairs[names[name[:cut]] * n + names[name[cut:]]] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.by_rank = np.array(order, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NONE`` where it doesn't merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left < self.size) & (right < self.size)
        return np.where(known, self.ranks[at], NONE)

    def count(self, parts: list[str]) -> np.ndarray:
        """Number of tokens of each part, in which a space is the space symbol."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        symbols, row = self.character[points].astype(np.int64), np.repeat(np.arange(len(parts)), sizes)
        tokens = sizes + tb.sums(self.extra[points], np.concatenate(([0], np.cumsum(sizes))))
        while len(symbols) > 1:
            rank = self.rank(symbols[:-1], symbols[1:])
            rank[row[1:] != row[:-1]] = NONE
            first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            lowest = np.minimum.reduceat(np.append(rank, NONE), first)
            spans = np.diff(np.append(first, len(row)))
            merge = np.flatnonzero((rank == np.repeat(lowest, spans)[:-1]) & (rank != NONE))
            if not len(merge):
                break
            merge = merge[_every_other(merge)]
            symbols[merge] = self.by_rank[rank[merge]]
            tokens -= np.bincount(row[merge], minlength=len(tokens))
            live = np.repeat(lowest != NONE, spans)
            live[merge + 1] = False
            symbols, row = symbols[live], row[live]
        return tokens


def _every_other(places: np.ndarray) -> np.ndarray:
    """From each run of adjoining places the 1st, 3rd, ...: merges of a repeated symbol can't overlap."""
    new = np.concatenate(([True], np.diff(places) != 1))
    start = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
    return (np.arange(len(places)) - start) % 2 == 0


@lru_cache(maxsize=2)
def merge_table(model: bytes) -> MergeTable:
    return MergeTable(model)


def with_token_count(docs: DataFrame, model: bytes, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text under a sentence-piece BPE model.

    The text is counted whole, without begin or end tokens; strings of special
    tokens are ordinary text.  A null or empty text has 0 tokens.  A column
    already called ``name`` is replaced.
    """

    def count(texts: tb.Texts) -> pa.Array:
        found = tb.chunks(texts, CUTS.encode())
        parts = [x.decode() for x in found.distinct.to_pylist()]
        # the library puts one space before a text, so a first part has a count of its own
        full = np.flatnonzero(np.diff(texts.bounds))
        heads = found.index[found.bounds[:-1][full]]
        own, which = np.unique(heads, return_inverse=True)
        tokens = merge_table(model).count(parts + [" " + parts[i] for i in own.tolist()])
        total = tb.sums(tokens[found.index], found.bounds)
        total[full] += tokens[len(parts) :][which] - tokens[heads]
        return pa.array(total, pa.int64())

    @F.arrow_udf("long")
    def n_tokens(column: pa.Array) -> pa.Array:
        return tb.per_run(column, count, pa.int64())

    return docs.withColumn(name, n_tokens.asNondeterministic()(tb.utf8(text)))


def piece_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, file: str = "piece_bpe_32k.model", limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        model = f.read()
    docs = read_table(spark, sf_dir, "documents").withColumn("n_bytes", F.octet_length(tb.utf8("text")).cast("long"))
    counted = with_token_count(docs, model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
