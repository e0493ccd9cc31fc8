"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

BPE gives every prefix of a byte string exactly one valid last token: the token
that ends there and can stand behind the last token of the shorter prefix before
it.  Storing that token for each prefix gives the encoding of the whole by
walking back from its end.  Bytes can be appended, and an edit needs new work
only from its place on, always with the result of encoding the new bytes afresh.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.sources.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60


class Vocabulary:
    """Tokens of a rank file, and which of them may stand side by side."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.token = {rank: token for token, rank in self.rank.items()}
        # every end of a token, with the token that it is itself, or -1
        self.ends = {raw[i:]: self.rank.get(raw[i:], -1) for raw in self.rank for i in range(len(raw))}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)
        tokens = [self.token.get(i, b"") for i in range(max(self.token) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))))

    def halves_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.halves:
            raw, found = self.token[token], None
            for cut in range(1, len(raw)):
                left, right = self.rank.get(raw[:cut], NEVER), self.rank.get(raw[cut:], NEVER)
                if max(left, right) < token and self._apart(left, right, token):
                    found = (left, right)
                    break
            self.halves[token] = found
        return self.halves[token]

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of rank below ``until`` joins bytes of both sides.

        Both tokens are taken apart from the latest merge back.  At each stage the
        two parts that touch would merge if their pair ranks before the merges that
        used them up; of equal ranks the one further left goes first.
        """
        left_used = right_used = until
        while True:
            joined = self.rank.get(self.token[left] + self.token[right], NEVER)
            if joined < left_used and (joined < right_used or joined == right_used != until):
                return False
            a = self.halves_of(left) if len(self.token[left]) > 1 else None
            b = self.halves_of(right) if len(self.token[right]) > 1 else None
            if a is None and b is None:
                return True
            if b is None or (a is not None and left >= right):
                left_used, left = left, a[1]
            else:
                right_used, right = right, b[0]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together encode to just these two."""
        return self._apart(left, right, NEVER)


class PrefixTokens:
    """Encoding of one pre-token that can be appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, raw: bytes = b""):
        self.vocabulary, self.raw, self.last = vocabulary, b"", [-1]
        self.append(raw)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for shorter prefixes stays valid."""
        known, fits, last = self.vocabulary.ends.get, self.vocabulary.fits, self.last
        raw = self.raw = self.raw + more
        for end in range(len(last), len(raw) + 1):
            start, token = end, -1
            while token < 0 or (start and not fits(last[start], token)):
                start -= 1
                token = known(raw[start:end]) if start >= 0 else None
                if token is None:
                    raise ValueError(f"no token fits at byte {end}")
            last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; work starts at the edit."""
        rest = new + self.raw[end:]
        self.raw, self.last = self.raw[:start], self.last[: start + 1]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.raw)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.token[self.last[end]])
        return out[::-1]


class Codec:
    """Encoder and decoder of a worker process, with the parts it has met before."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.vocabulary, self.split = Vocabulary(rank_file), regex.compile(pattern)
        self.memo = tb.Memo(self.parts)

    def parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each text part; new words go in order, so that each is an edit near the end of the one before."""
        split = [self.split.findall(x.decode()) for x in parts]
        word, ids = PrefixTokens(self.vocabulary), {}
        for new in sorted({x for found in split for x in found}):
            raw = new.encode()
            same = len(os.path.commonprefix((raw, word.raw)))
            word.replace(same, len(word.raw), raw[same:])
            ids[new] = array("I", word.ids()).tobytes()
        return [b"".join([ids[x] for x in found]) for found in split]

    def encode(self, texts: tb.Texts) -> pa.Array:
        return tb.binaries(*tb.encode_texts(texts, self.memo))

    def decode(self, ids: tb.Texts) -> pa.Array:
        raw, ends = tb.spread(self.vocabulary.data, self.vocabulary.bounds, ids.data.view(np.uint32))
        return tb.binaries(raw, ends[ids.bounds // 4])


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)


def with_token_ids(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian unsigned 32-bit integers.

    Texts are encoded whole, without special tokens; a null text counts as empty
    and gives no ids.  A column already called ``name`` is replaced.
    """

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return tb.per_run(column, codec(rank_file, pattern).encode, pa.binary())

    return docs.withColumn(name, encode.asNondeterministic()(tb.utf8(text)))


def with_decoded(encoded: DataFrame, rank_file: bytes, pattern: str = PATTERN, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return tb.per_run(column, codec(rank_file, pattern).decode, pa.binary())

    return encoded.withColumn(name, decode.asNondeterministic()(F.coalesce(F.col(ids), F.lit(b""))))


def with_checked_ids(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN, text: str = "text", name: str = "encoded") -> DataFrame:
    """``docs`` with a struct column ``name``: the token ``ids`` of each text, and whether they decode to its bytes (``exact``).

    One worker per task does both, so the vocabulary is held once.  A null text counts
    as empty.  A column already called ``name`` is replaced.
    """

    @F.arrow_udf("ids binary, exact boolean")
    def encode(column: pa.Array) -> pa.Array:
        c, out = codec(rank_file, pattern), []
        for texts in tb.runs(column):
            ids = c.encode(texts)
            exact = [a == b for a, b in zip(tb.per_run(ids, c.decode, pa.binary()).to_pylist(), texts.each())]
            out.append(pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], names=["ids", "exact"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("ids", pa.binary()), ("exact", pa.bool_())]))

    return docs.withColumn(name, encode.asNondeterministic()(tb.utf8(text)))


def read_ranks(tokenizer_dir: str | None = None, file: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def encode_round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id``, token count, and digests of the ids and of the bytes decoded from them."""
    encoded = with_token_ids(docs.select("doc_id", "text"), rank_file).select("doc_id", "ids")
    return with_decoded(encoded, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    return encode_round_trip(read_table(spark, sf_dir, "documents"), read_ranks(tokenizer_dir))
