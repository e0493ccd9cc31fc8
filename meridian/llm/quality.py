"""Quality rules: how far a text's character and word shares lie from those of known languages.

Each text is counted into two histograms: classes of characters, and the common
words of several languages.  The Jensen-Shannon distance (base 2, from 0 to 1) of
each histogram to the nearest language reference shows text that is no prose:
tables, code, lists of symbols, shouting.  Short texts give noisy histograms, so
each distance counts only from a minimum length on.  The references are summed
over all texts of the corpus whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import textbatch as tb
from meridian.sources.tables import read_table

#: Frequent function words of each language that has a reference.
COMMON_WORDS = {
    "de": "der die und das ist nicht zu den ein mit von auf für im dem des sich eine als auch es an er sie",
    "en": "the of and to in a is that it for was on are as with be by this at from or have an not",
    "es": "el la de que y en los se del las un por con una su para es al lo como más no",
    "fr": "le la les de des et un une du en est que qui dans pour pas au par sur il elle ce ne",
}

SYMBOLS = b"#*$%&|<>"
LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL, OTHER, WITHIN = range(8)


def _character_classes() -> np.ndarray:
    """Class of each byte value; a longer character counts by its first byte, as OTHER."""
    table = np.full(256, SYMBOL, np.int64)
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = LOWER, UPPER, DIGIT
    table[tb.BLANK] = BLANK
    table[list(b".,;:!?'\"()-")] = STOP
    table[0x80:0xC0], table[0xC0:] = WITHIN, OTHER
    return table


CLASS_OF = _character_classes()
WORD_CODES = {w: i + 1 for i, w in enumerate(sorted({w.encode() for line in COMMON_WORDS.values() for w in line.split()}))}
N_CODES = len(WORD_CODES) + 1


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules.

    The distance rules hold from ``min_words_for_distance`` words on.  Sampling
    noise in a histogram falls with the root of the length, so each distance may
    exceed its bound by its noise term divided by the root of the word count.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    min_words_for_distance: int = 50
    max_class_distance: float = 0.17
    class_noise: float = 0.9
    max_word_distance: float = 0.24
    word_noise: float = 1.2


def _histograms(texts: tb.Texts, found: tb.Pieces) -> tuple[np.ndarray, np.ndarray]:
    n = len(texts)
    text = np.repeat(np.arange(n), np.diff(texts.bounds))
    classes = np.bincount(text * 8 + CLASS_OF[texts.data], minlength=n * 8).reshape(n, 8)[:, :WITHIN]
    codes = np.array([WORD_CODES.get(w.strip(b".,;:!?'\"()").lower(), 0) for w in found.distinct.to_pylist()], np.int64)
    text = np.repeat(np.arange(n), np.diff(found.bounds))
    common = np.bincount(text * N_CODES + codes[found.index], minlength=n * N_CODES).reshape(n, N_CODES)
    return classes, common


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to one reference row; 1 for an empty row."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 1.0)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list[int], list[int]]]:
    """Character-class and common-word counts of each language of ``COMMON_WORDS``, over all its texts.

    At most one row per such language reaches the caller.  A language without
    texts has no reference.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, done = np.array(batch.column(0).to_pylist()), 0
            for texts in tb.runs(batch.column(1)):
                both = np.hstack(_histograms(texts, tb.words(texts)))
                own = langs[done : done + len(texts)]
                done += len(texts)
                for name in np.unique(own):
                    total = both[own == name].sum(axis=0)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(total), "place": range(len(total)), "n": total})

    known = docs.where(F.col(lang).isin(list(COMMON_WORDS))).select(F.col(lang).alias("lang"), tb.utf8(text).alias("text"))
    parts = known.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    out: dict[str, list[int]] = {}
    for row in parts.orderBy("lang", "place").collect():
        out.setdefault(row.lang, []).append(row.n)
    return {name: (n[:WITHIN], n[WITHIN:]) for name, n in out.items()}


def _repeats(texts: tb.Texts, found: tb.Pieces, width: int = 5) -> np.ndarray:
    """For each text, its words in windows of ``width`` words that occur twice or more in it."""
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(found.bounds))
    keys = tb.rolling(tb.hashes(found.distinct)[found.index], width)
    places = np.flatnonzero(tb.inside(found.bounds, width))
    keys = keys[places] ^ (text[places] + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    hit = np.zeros(max(0, len(text) - width + 1), bool)
    hit[places[order[1:][same]]] = True
    hit[places[order[:-1][same]]] = True
    return tb.sums(tb.covered(hit, width, len(text)), found.bounds)


MEASURES = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [(n, pa.float64()) for n in ("class_distance", "word_distance")]
    + [(n, pa.bool_()) for n in ("base_failed", "kept")]
)
MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_START = np.arange(256) & 0xC0 != 0x80


def with_quality(docs: DataFrame, text: str = "text", lang: str = "lang", limits: Limits = Limits(), name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` of measures and the verdict ``kept``.

    A null text counts as empty: no words, so it fails the length rule.  With no
    text of a known language there are no references, both distances are 0 and
    only the base rules decide.  A column already called ``name`` is replaced.
    """
    references = language_references(docs, text, lang)

    def measure(texts: tb.Texts) -> pa.Array:
        found = tb.words(texts)
        classes, common = _histograms(texts, found)
        near = [np.zeros(len(texts)), np.zeros(len(texts))]
        if references:
            near = [np.min([distance(own, np.array(r[i])) for r in references.values()], axis=0) for i, own in enumerate((classes, common))]
        n_words = np.diff(found.bounds)
        lines = ([x for x in raw.split(b"\n") if x.strip()] for raw in texts.each())
        repeated = _repeats(texts, found)
        failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeated_percent * n_words)
        root = np.sqrt(np.maximum(n_words, 1))
        odd = near[0] > limits.max_class_distance + limits.class_noise / root
        odd |= near[1] > limits.max_word_distance + limits.word_noise / root
        odd &= n_words >= limits.min_words_for_distance
        columns = [
            n_words,
            tb.sums(_IS_START[texts.data] & ~tb.BLANK[texts.data], texts.bounds),
            tb.sums(_IS_SYMBOL[texts.data], texts.bounds),
            np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, len(texts)),
            repeated,
            *near,
            failed,
            ~failed & ~odd,
        ]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MEASURES)], fields=list(MEASURES))

    @F.arrow_udf(MEASURES_DDL)
    def quality(column: pa.Array) -> pa.Array:
        return tb.per_run(column, measure, MEASURES)

    return docs.withColumn(name, quality.asNondeterministic()(tb.utf8(text)))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, sf_dir, "documents")
    return with_quality(docs).select("doc_id", "quality.*")
