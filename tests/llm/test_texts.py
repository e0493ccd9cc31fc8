"""Quality rules, language id, copies, passages, byte repeats, the mix and top-k against plain versions on small rows."""

import random

import numpy as np

from meridian.llm import byte_repeats, languages, mixing, quality, top_k
from meridian.llm.byte_repeats import earlier_strings, without_repeats
from meridian.llm.near_copies import aligned, copy_classes, edit_distances, sketches
from meridian.llm.passages import without_passages
from meridian.llm.phrases import keyed
from meridian.llm.textbatch import Texts


def repeated_texts():
    """Made-up texts that share stretches of many lengths, within and between them."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    pool = [[rng.choice(words) for _ in range(n)] for n in (30, 49, 50, 51, 80, 160)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(pool) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(1, 60))] for _ in range(4)]
        texts.append(" ".join(w for p in parts for w in p))
    return [*texts, "ab " * 200, "ab " * 90, "", None]


def texts_of(words):
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return Texts(raw, np.array([0, len(raw)]))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_passages_match_brute_force(spark):
    texts, first, want = repeated_texts(), {}, {}
    for i, text in enumerate(texts):
        w = (text or "").split()
        for a in range(len(w) - 49):
            first.setdefault(tuple(w[a : a + 50]), i)
        gone = {a + j for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for j in range(50)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone).encode())
    rows = without_passages(frame(spark, texts)).select("doc_id", "passages.*").collect()
    assert {r[0]: (r[1], r[2], bytes(r[3])) for r in rows} == want


def test_byte_repeats_match_brute_force(spark):
    texts, seen, want = repeated_texts(), set(), {}
    for i, text in enumerate(texts):
        raw, gone = (text or "").encode(), set()
        for a in range(len(raw) - 99):
            part = raw[a : a + 100]
            if part in seen:
                gone.update(range(a, a + 100))
            seen.add(part)
        want[i] = (len(raw), len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(raw) if j not in gone))
    rows = without_repeats(frame(spark, texts)).select("doc_id", "repeats.*").collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in rows} == want


def test_sorted_suffixes_and_single_strings_find_the_same(spark):
    texts, known, want = repeated_texts() + ["\0" * 150, "\0" * 99 + "a" + "\0" * 120], set(), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        parts = [raw[a : a + 100] for a in range(len(raw) - 99)]
        want |= {(i, a) for a, part in enumerate(parts) if part in known}
        known.update(parts)
    base = keyed(frame(spark, texts), "text", "doc_id")
    for crowd in (0, 5, 2000):
        rows = earlier_strings(base, crowd).select("id", "spans").collect()
        assert {(r.id, a) for r in rows for s in r.spans for a in range(s.start, s.start + s.size)} == want


def test_only_strings_that_share_most_of_their_bytes_are_compared_one_by_one(spark, monkeypatch):
    # made-up texts around one common line: only the last repeats more than that
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefghij", k=n))
    line = "the common line of all these texts, once each"
    texts = [noise(150) + line + noise(150) for _ in range(40)]
    texts.append(noise(19) + "-" + texts[7][90:260])
    made, hashed = spark.sparkContext.accumulator(0), byte_repeats._string_hashes

    def counted(batches):
        for batch in hashed(batches):
            made.add(len(batch))
            yield batch

    monkeypatch.setattr(byte_repeats, "_string_hashes", counted)
    rows = earlier_strings(keyed(frame(spark, texts), "text", "doc_id"), 0).select("id", "spans").collect()
    assert {(r.id, a) for r in rows for s in r.spans for a in range(s.start, s.start + s.size)} == {(40, 20 + a) for a in range(71)}
    assert 0 < made.value < 1000


def test_rows_that_share_a_key_lose_only_their_own_repeats(spark):
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared, others = new(60), [new(n) for n in (5, 70, 300, 90)]
    rows = [(key, " ".join(x)) for key in (None, 3) for x in others]
    rows += [(None, " ".join(new(9) + shared)), (3, " ".join(new(200) + shared + new(7))), (3, " ".join(new(2))), (4, " ".join(shared + new(1)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = {None: -1}
    for operator, name, width, cut in ((without_passages, "passages", 50, str.split), (without_repeats, "repeats", 100, str.encode)):
        want = []
        for key, text in rows:
            earlier = [cut(t) for k, t in rows if first.get(k, k) < first.get(key, key)]
            known = {tuple(x[a : a + width]) for x in earlier for a in range(len(x) - width + 1)}
            units = cut(text)
            gone = {a + j for a in range(len(units) - width + 1) if tuple(units[a : a + width]) in known for j in range(width)}
            want.append((str(key), text, len(gone)))
        got = [(str(r[0]), r[1], r[2]) for r in operator(docs).select("doc_id", "text", f"{name}.n_removed").collect()]
        assert sorted(got) == sorted(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_alignment_matches_edit_distance():
    rng, pairs = random.Random(2), []
    for _ in range(150):
        a = [rng.randrange(9) for _ in range(rng.randrange(1, 50))]
        b = [x for x in a if rng.random() > 0.1] + [rng.randrange(9) for _ in range(rng.randrange(3))]
        pairs.append((np.array(a, np.uint64) * np.uint64(4), np.array(b, np.uint64) * np.uint64(4)))
    want = [edits(a.tolist(), b.tolist()) for a, b in pairs]
    assert edit_distances(pairs, 64).tolist() == want
    assert aligned(pairs).tolist() == [len(b) > 0 and 5 * d <= max(len(a), len(b)) for d, (a, b) in zip(want, pairs)]


def test_copies_share_a_class(spark):
    rng = random.Random(4)
    new = lambda n: [f"v{rng.randrange(5000)}" for _ in range(n)]
    base, other = new(300), new(300)
    near = list(base)
    near[40], near[200] = "changed", "too"
    texts = [" ".join(x) for x in (other, base, near, base)] + ["\n".join(base), " ".join(new(150) + base[:150]), "", "", None, "one two", "one  two"]
    classes = {r.id: r.class_id for r in copy_classes(frame(spark, texts)).collect()}
    assert classes == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}
    assert copy_classes(frame(spark, texts).where("false")).count() == 0


def test_near_copies_of_a_late_original_share_a_class(spark):
    """Each variant rewrites other stretches of a text that comes last, so variants are near copies of that text alone."""
    rng = random.Random(6)
    new = lambda n: [f"v{rng.randrange(100000)}" for _ in range(n)]
    original, texts = new(400), []
    for _ in range(200):
        text = list(original)
        for at in rng.sample(range(0, 400, 20), 3):
            text[at : at + 20] = new(20)
        texts.append(text)
    classes = {r.id: r.class_id for r in copy_classes(frame(spark, [" ".join(x) for x in [*texts, original]])).collect()}
    shared = lambda text: set(sketches(texts_of(text)).field("keys")[0].as_py())
    assert {classes[i] for i, text in enumerate(texts) if shared(text) & shared(original)} == {0}


def test_quality_of_odd_texts(odd_docs):
    rows = {r.doc_id: r for r in quality.with_quality(odd_docs).select("doc_id", "text", "source", "quality.*").collect()}
    assert len(rows) == odd_docs.count()
    for r in rows.values():
        assert r.n_words == len((r.text or "").encode().split())
        assert r.word_chars == sum(len(w.decode()) for w in (r.text or "").encode().split())
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert not rows[0].kept


def test_junk_fails_and_prose_stays(spark):
    rng = random.Random(1)
    common = quality.COMMON_WORDS["en"].split()
    word = lambda: rng.choice(common) if rng.random() < 0.45 else "".join(rng.choice("etaoinshr") for _ in range(6))
    prose = [" ".join(word() for _ in range(200)) + "." for _ in range(20)]
    junk = " ".join(word().upper() + "$$$!!" for _ in range(200))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, junk])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.with_quality(docs).where("quality.kept").select("doc_id").collect()}
    assert kept == set(range(20))


def test_language_backs_off_to_letter_groups(spark):
    docs = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate([("der hund und die katze", "de"), ("the dog and the cat", "en")] * 5)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    asked = frame(spark, ["the dog", "hunde katzen", "", None, "123 %%"])
    got = [tuple(r) for r in languages.with_language(asked, model).orderBy("doc_id").select("language.*").collect()]
    assert [g for g, _ in got] == ["en", "de", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got)
    assert languages.with_language(asked, languages.train(docs.where("false"))).where("language.lang_pred = 'und'").count() == 5


def test_mix_meets_targets(spark, odd_docs):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(0, 40), rng.choice(["a", "b", "c", None]) if i else "tiny") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.with_copies(docs).select("source", "mix.*").collect()
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-9
        assert abs(sum(r.copies * r.size for r in own) - target) <= 2
    again = {r.doc_id: r.mix for r in mixing.with_copies(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.mix for r in mixing.with_copies(docs).collect()}
    assert mixing.with_copies(odd_docs).count() == odd_docs.count()
    assert mixing.with_copies(docs.where("false")).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(400, 10)), 1)
    vectors[7] = vectors[9] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 10), (1050, [None] * 10)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_k.top_k(frame.where("vec_id % 50 = 0"), frame).collect()}
    m, want = np.floor(vectors * 256), set()
    for q in range(0, 400, 50):
        order = [i for i in sorted(range(400), key=lambda i: (-(m[i] @ m[q]), i)) if i != q][:5]
        want |= {(q, rank + 1, i, int(m[i] @ m[q])) for rank, i in enumerate(order)}
    assert got == want


def test_top_k_with_many_ties_and_more_queries_than_are_scored_at_once(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1, 2, size=(700, 6))
    vectors[:9] = 0
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    scores = (vectors * 256) @ (vectors * 256).T
    want = set()
    for q in range(700):
        order = [i for i in np.lexsort((np.arange(700), -scores[q])).tolist() if i != q][:5]
        want |= {(q, rank + 1, i, int(scores[q, i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in top_k.top_k(frame, frame).collect()} == want
    few = frame.where("vec_id < 3")
    assert sorted((r.query_id, r.vec_id) for r in top_k.top_k(few, few).collect()) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert top_k.top_k(few.limit(0), few).count() == 0 and top_k.top_k(few, few.limit(0)).count() == 0
