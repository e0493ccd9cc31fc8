"""Token counts, ids and files against the tokenizer libraries."""

import os
import zlib

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from meridian.llm import byte_bpe, piece_counts, token_files
from meridian.runtime import scratch_path


def by_id(rows):
    return {r[0]: tuple(r)[1:] for r in rows}


def test_piece_counts_match_library(odd_docs, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, n in piece_counts.with_token_count(odd_docs, model).select("text", "n_tokens").collect():
        assert n == len(library.encode(text or "")), text


def test_byte_ids_match_library_and_decode(odd_docs, tokenizer_dir):
    ranks = byte_bpe.read_ranks(tokenizer_dir)
    known = byte_bpe.Vocabulary(ranks).rank
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    rows = byte_bpe.with_decoded(byte_bpe.with_token_ids(odd_docs, ranks), ranks).select("text", "ids", "decoded").collect()
    for text, ids, decoded in rows:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or ""), text
        assert bytes(decoded) == (text or "").encode()


def test_edits_give_the_same_tokens_as_encoding_afresh(tokenizer_dir):
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(tokenizer_dir))
    word = byte_bpe.PrefixTokens(vocabulary, b" interna")
    word.append(b"tionalised")
    assert word.ids() == byte_bpe.PrefixTokens(vocabulary, b" internationalised").ids()
    word.replace(3, 6, b"XYZthe")
    assert word.ids() == byte_bpe.PrefixTokens(vocabulary, b" inXYZthenationalised").ids()


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as f:
        raw = f.read()
    library = Tokenizer.from_str(raw.decode())
    library.encode_special_tokens = True
    path = scratch_path(spark, "token-file-test")
    token_files.write_token_files(odd_docs, path, raw)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in odd_docs.select("doc_id", "text").collect()}
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, path).collect()}
    assert got == want
    one = token_files.read_token_files(spark, path, [5]).collect()
    assert [r.doc_id for r in one] == [5]
    assert zlib.crc32(bytes(one[0].ids)) == zlib.crc32(np.array(want[5], "<u4").tobytes())


def test_token_files_of_an_empty_table(spark, odd_docs, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as f:
        raw = f.read()
    path = scratch_path(spark, "token-file-test")
    token_files.write_token_files(odd_docs.where("false"), path, raw)
    assert token_files.read_token_files(spark, path).count() == 0
