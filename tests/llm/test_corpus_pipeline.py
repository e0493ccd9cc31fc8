"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from meridian.llm import quality


def test_text_beside_a_cut_passage_keeps_its_white_space(spark):
    rng = random.Random(1)
    header = " ".join(f"h{rng.randrange(10**6)}" for _ in range(60))
    before, after = "# é\n\n", "\n\ndef f(x):\n\tif x:\n\t\treturn  1\n"
    texts = [header, before + header + after, header + "\t|\ta  b\r\n" + header + "\n", header, None, " a\n b"]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "row_id long, text string, n_chars long")
    docs = docs.selectExpr("row_id", "row_id as doc_id", "text", "n_chars")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_passages(spark, docs, "").collect()}
    want = {0: header, 1: before + after, 2: "\t|\ta  b\r\n\n", 4: None, 5: " a\n b"}
    assert got == {i: (t, None if t is None else len(t)) for i, t in want.items()}


def test_null_and_repeated_ids_keep_one_row_of_each_text(spark, tmp_path):
    rng = random.Random(2)
    common = quality.COMMON_WORDS["en"].split()
    word = lambda: rng.choice(common) if rng.random() < 0.45 else "".join(rng.choice("etaoinshr") for _ in range(6))
    prose = [" ".join(word() for _ in range(200)) + "." for _ in range(5)]
    passage = " ".join(word() for _ in range(60))
    ids = [(None, 0), (None, 1), (7, 2), (7, 2), (7, 3), (9, 4), (8, 4), (None, 3)]
    rows = [(i, prose[t], "en", "s", len(prose[t])) for i, t in ids]
    rows += [(None, f"{' '.join(word() for _ in range(150))} {passage}", "en", "s", 0) for _ in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for i, stage in enumerate([corpus_pipeline.filter_quality, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_passages]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    got = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((str(i), prose.index(t)) for i, t in got if t in prose) == [("7", 2), ("8", 4), ("None", 0), ("None", 1), ("None", 3)]
    assert len(got) == 7 and sum(passage in t for _, t in got) == 1


def test_token_ids_are_decoded_and_compared(spark):
    texts = ["é\n\tone  two", "", None, "日本語 🎉"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [r.exact for r in corpus_pipeline.encode(spark, docs, "").collect()] == [True] * 4


def test_whole_run_takes_empty_tables_and_its_own_column_names(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long, row_id string, place string"
    words = " ".join(quality.COMMON_WORDS["en"].split()[:40]) + "."
    for name, rows in (("none", []), ("some", [(1, words, "en", "s", 9, "r", "p"), (2, None, "en", "s", 9, "r", "p")])):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert len(corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()) <= len(rows)
