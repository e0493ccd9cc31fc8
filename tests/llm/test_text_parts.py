"""Texts parted at words, marks and line breaks against the tokenizer libraries, on made-up texts of odd characters."""

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from meridian.llm import textbatch as tb
from meridian.llm.byte_bpe import PATTERN, Codec, read_ranks
from meridian.llm.token_files import Encoder

PARTS = [" ", "  ", "\n", "\r\n", "\t", "\v", "\x1c", "\x85", " ", "　", " ", "'", "'s", "'ll", "'S", "’", "×", "é", "ß", "Ж", "中", "😀", "é",
         "<|endoftext|>", ".", ",", "(", "\"", "_", "-", "$", "\x00", "\x7f", "7", "42", "²", "a", "don", "word", "The", "über", "naïve"]


def made_up(n=3000):
    rng = random.Random(11)
    return ["", " ", "\n", "'s", "a"] + ["".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(n)]


def test_parted_texts_get_the_ids_of_the_libraries():
    texts = made_up()
    column = pa.array([t.encode() for t in texts], pa.binary())
    ranks = read_ranks()
    codec = Codec(ranks, PATTERN)
    plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=codec.vocabulary.rank, special_tokens={})
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        raw = f.read()
    library, encoder = Tokenizer.from_str(raw.decode()), Encoder(raw)
    library.encode_special_tokens = True
    for encode, want in [
        (codec.encode, [plain.encode_ordinary(t) for t in texts]),
        (lambda x: tb.binaries(*tb.encode_texts(x, encoder.memo)), [library.encode(t, add_special_tokens=False).ids for t in texts]),
    ]:
        got = [np.frombuffer(x, np.uint32).tolist() for x in tb.per_run(column, encode, pa.binary()).to_pylist()]
        assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_memory_of_parts_keeps_what_is_used():
    asked = []
    memo = tb.Memo(lambda parts: asked.extend(parts) or [b"\1\0\0\0" * len(x) for x in parts], size=3)
    for i in range(6):
        ids, bounds = memo(pa.array([b"often", b"%d" % i, b"x%d" % i], pa.large_binary()))
        assert bounds.tolist() == [0, 5, 6, 8] and len(ids) == 8
    assert asked.count(b"often") == 1 and len(memo.known) + len(memo.older) <= 10
