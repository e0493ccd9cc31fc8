"""Language identification, word first with a backoff to shorter and shorter letter groups.

A known word scores each language by the logarithm of its frequency there.  A word
that the model hasn't seen is scored by the letter groups in it: those of five
letters that are known, else those of four, and so on.  The language of a text is
the one with the highest sum over its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.sources.tables import read_table

UNKNOWN = "und"
LONGEST = 5


def letters(word: bytes) -> str:
    """The letters of a word in lower case; marks, digits and signs go."""
    text = word.decode()
    return (text if text.isalpha() else "".join(filter(str.isalpha, text))).lower()


def groups(word: str, n: int) -> list[str]:
    """Groups of ``n`` letters of a word whose ends are marked; they can't be mistaken for words."""
    marked = f"<{word}>" if n > 1 else word
    return [f"{n}:{marked[i : i + n]}" for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class Model:
    """Log frequencies by language of words and letter groups."""

    languages: tuple[str, ...]
    scores: dict[str, tuple[float, ...]]

    def score(self, word: str) -> tuple[float, ...]:
        if word in self.scores:
            return self.scores[word]
        for n in range(LONGEST, 0, -1):
            if known := [self.scores[g] for g in groups(word, n) if g in self.scores]:
                return tuple(sum(x) / len(known) for x in zip(*known))
        return (0.0,) * len(self.languages)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", n_documents: int = 5_000, n_entries: int = 100_000) -> Model:
    """Fit a model on about ``n_documents`` texts with a language, chosen by a hash of their key.

    It keeps the ``n_entries`` most frequent words and letter groups, so the model
    that every task receives is bounded.  Frequencies are smoothed by half a count.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = n_documents / max(1, known.count())
    chosen = known.where(F.coalesce(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1 << 20)), F.lit(0)) <= int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, langs = 0, batch.column(0).to_pylist()
            for texts in tb.runs(batch.column(1)):
                found = tb.words(texts)
                names, own = [letters(x) for x in found.distinct.to_pylist()], langs[done : done + len(texts)]
                done += len(texts)
                place = {name: i for i, name in enumerate(sorted(set(own)))}
                text_of = np.repeat([place[x] for x in own], np.diff(found.bounds))
                table = np.bincount(text_of * len(names) + found.index, minlength=len(place) * len(names)).reshape(len(place), -1)
                for name, i in place.items():
                    totals: Counter[str] = Counter()
                    for at in np.flatnonzero(table[i]).tolist():
                        if word := names[at]:
                            n = int(table[i, at])
                            totals[word] += n
                            for size in range(1, LONGEST + 1):
                                for group in groups(word, size):
                                    totals[group] += n
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(totals), "entry": list(totals), "n": list(totals.values())}, COUNTS)

    counted = chosen.select(F.col(lang).alias("lang"), tb.utf8(text).alias("text")).mapInArrow(count, "lang string, entry string, n long")
    counted = counted.groupBy("entry", "lang").agg(F.sum("n").alias("n"))
    by_entry = counted.groupBy("entry").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    rows = by_entry.where("total > 1").orderBy(F.desc("total"), "entry").limit(n_entries).collect()
    return fitted({row.entry: row.n for row in rows})


COUNTS = pa.schema([("lang", pa.string()), ("entry", pa.string()), ("n", pa.int64())])


def fitted(counts: dict[str, dict[str, int]]) -> Model:
    """A model from counts of each entry by language; each kind of entry has frequencies of its own."""
    languages = tuple(sorted({lang for n in counts.values() for lang in n}))
    kind = lambda entry: entry[:2] if entry[1:2] == ":" else ""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.ones(len(languages)))
    arrays = {entry: np.array([n.get(x, 0) for x in languages], float) for entry, n in counts.items()}
    for entry, n in arrays.items():
        totals[kind(entry)] += n
    return Model(languages, {entry: tuple(np.log((n + 0.5) / totals[kind(entry)])) for entry, n in arrays.items()})


class Scorer:
    """A worker's model and the scores of words that it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[bytes, tuple[float, ...]] = {}

    def __call__(self, words: pa.Array) -> np.ndarray:
        """One row for each word: its score for each language, then 1 if it holds a letter."""
        names = words.to_pylist()
        if len(self.known) > 150_000:
            self.known.clear()
        for raw in names:
            if raw not in self.known:
                word = letters(raw)
                self.known[raw] = (*self.model.score(word), 1.0) if word else (0.0,) * (len(self.model.languages) + 1)
        return np.array([self.known[x] for x in names], np.float64).reshape(len(names), len(self.model.languages) + 1)


def with_language(docs: DataFrame, model: Model, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang_pred`` and ``score``.

    The score is the probability of the language against the model's others, by the
    mean over the words of the text.  A text that is null or has no letters is
    ``und`` with score 0, as is every text under an empty model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(model))  # a worker keeps its copy, with the words met
    languages = np.array([*model.languages, UNKNOWN])

    def predict(texts: tb.Texts, scorer: Scorer) -> pa.Array:
        found = tb.words(texts)
        rows = scorer(found.distinct)
        total = np.stack([tb.sums(column[found.index], found.bounds) for column in rows.T], axis=1)
        n, total = total[:, -1], total[:, :-1]
        if not total.shape[1]:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], fields=list(ANSWER))
        best = np.where(n > 0, total.argmax(axis=1), len(languages) - 1)
        mean = total / np.maximum(n, 1)[:, None]
        chance = np.exp(mean - mean.max(axis=1, keepdims=True))
        score = np.where(n > 0, 1 / chance.sum(axis=1), 0.0)
        return pa.StructArray.from_arrays([pa.array(languages[best], pa.string()), pa.array(score)], fields=list(ANSWER))

    @F.arrow_udf("lang_pred string, score double")
    def language(column: pa.Array) -> pa.Array:
        return tb.per_run(column, lambda texts: predict(texts, shared.value), ANSWER)

    return docs.withColumn(name, language.asNondeterministic()(tb.utf8(text)))


ANSWER = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from two thirds of them; the others are marked as held out."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")
