"""Toxicity scores from a weighted lexicon that spelling tricks don't evade.

Texts are folded before they are searched: accents, look-alike letters of other
alphabets and digits that stand for letters become plain letters, and invisible
characters go.  One Aho-Corasick automaton then finds all entries in one pass.
An entry is a whole word or the start of one.  An exception phrase, found in the
same pass, silences the entries inside it.  The found weight is set against the
length of the text.

The lexicon, its exceptions and the scale of the score are learnt from labels.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, reduce
from operator import or_

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import held_out, text_blocks, training_sample

# Letters of other alphabets, and digits, that pass for Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
              "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "κ": "k",
              "ı": "i", "ø": "o", "ł": "l", "@": "a", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
STEMS = range(4, 8)
_DROP = 1


@cache
def _folds() -> np.ndarray:
    """The ASCII code that each code point folds to: a letter, a space, or 1 for none at all."""
    table = np.full(0x110000, 32, np.uint8)
    for c in [*range(0x3000), *range(0xFF00, 0xFFF0), *range(0x1D400, 0x1D800)]:
        base = unicodedata.normalize("NFKD", chr(c)).lower()[:1]
        base = LOOKALIKES.get(base, base)
        if unicodedata.category(chr(c)) in ("Mn", "Cf"):
            table[c] = _DROP
        elif "a" <= base <= "z":
            # l, i and 1 are hard to tell apart, so they are one letter
            table[c] = ord("i" if base == "l" else base)
        elif chr(c).isalpha():
            table[c] = ord("~")
    table[0x3000:0xFF00] = ord("~")
    return table


def fold(text: str) -> str:
    """The folded form of one text, with a space at either end."""
    return next(folded(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())])))


def folded(data: np.ndarray, offsets: np.ndarray):
    """The folded form of each text of a run, with a space at either end."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = _folds()[points]
    keep = letters != _DROP
    bounds = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]]
    text = letters[keep].tobytes().decode("ascii")
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield f" {text[a:b]} "


@dataclass
class Lexicon:
    """Folded entries with weights, exception phrases, and the score's scale; a space marks a word's edge."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float, float] = (-2.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, w in self.weights.items():
            found.add_word(entry, (len(entry), w))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """(weight found, words) of a folded text; a word counts once, with its heaviest entry."""
    heaviest: dict[int, float] = {}
    silent: list[tuple[int, int]] = []
    if len(automaton):
        for end, (size, weight) in automaton.iter(text):
            start = end - size + 1
            if weight:
                heaviest[start] = max(heaviest.get(start, 0.0), weight)
            else:
                silent.append((start, end))
    return sum(w for at, w in heaviest.items() if not any(a <= at < b for a, b in silent)), text.count(" ") - 1


def _terms(text: str) -> set[str]:
    """The whole words of a folded text and the starts of its longer words."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def _count_terms(batches):
    schema = pa.schema([("label", pa.int32()), ("term", pa.string()), ("n", pa.int64())])
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            labels = batch.column("label").slice(first, len(offsets) - 1).to_pylist()
            counts = {label: Counter() for label in set(labels)}
            for label, text in zip(labels, folded(data, offsets)):
                counts[label].update(_terms(text))
            for label, c in counts.items():
                yield pa.record_batch([pa.array([label] * len(c), pa.int32()), pa.array(list(c), pa.string()), pa.array(list(c.values()), pa.int64())], schema=schema)


def _measure_all(lexicon: Lexicon, keep: list[str], kinds: str):
    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                found = np.array([measure(t, automaton) for t in folded(data, offsets)], float)
                yield pa.record_batch([*(rows.column(c) for c in keep), pa.array(found[:, 0]), pa.array(found[:, 1])], names=[*keep, "weight", "words"])

    return run, f"{kinds}, weight double, words double"


def _score(scale: tuple[float, float, float]):
    a, b, c = (F.lit(float(x)) for x in scale)
    return 1 / (1 + F.exp(-(a + b * F.log1p("weight") + c * F.log1p("words"))))


def _logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a light ridge, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), x.T @ (w * (y - p)) - 0.1 * beta)
        beta += np.clip(step, -3, 3)
    return beta


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 3000, exceptions: list[str] | None = None) -> Lexicon:
    """A lexicon from at most ``per_class`` documents with toxic = 1 and as many with 0.

    An entry's weight is the log of how much more often toxic documents have it,
    taken at the cautious end of what chance allows.  ``exceptions`` adds phrases.
    Words that clean documents use although they start like an entry become exceptions.
    """
    phrases = [fold(p) for p in exceptions or []]
    known = labels.where("toxic in (0, 1)").where(~held_out())
    sample = training_sample(docs, known, "toxic", per_class).select("text", F.col("label").cast("int").alias("label")).persist()
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return Lexicon({}, phrases, (-2.0 if 1 not in sizes else 2.0, 0.0, 0.0))
    terms = (sample.mapInArrow(_count_terms, "label int, term string, n long").groupBy("term")
             .agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, n, 0)")).alias("clean")).where("toxic + clean >= 4").persist())
    low = F.greatest(F.lit(0.01), F.col("toxic") - 2 * F.sqrt("toxic")) / sizes[1]
    high = (F.col("clean") + 1 + F.sqrt("clean")) / sizes[0]
    entries = terms.withColumn("weight", F.log(low / high)).where("weight > 1.5").orderBy(F.desc("weight"), F.length("term"), "term").limit(5000).collect()
    weights = {r.term: r.weight for r in entries}
    innocent = terms.where("term like '% ' and clean >= 4 and toxic < clean")
    starts = {n: [t for t in weights if t[-1] != " " and len(t) == n + 1] for n in STEMS}
    inside = reduce(or_, [F.substring("term", 1, n + 1).isin(known) for n, known in starts.items()])
    phrases += sorted(r.term for r in innocent.where(inside).collect() if r.term not in weights)
    lexicon = Lexicon(weights, phrases)
    run, kinds = _measure_all(lexicon, ["label"], "label int")
    found = sample.mapInArrow(run, kinds).toPandas()
    rates = known.groupBy("toxic").count().collect()
    share = {r.toxic: r["count"] / sizes[r.toxic] for r in rates if r.toxic in sizes}
    x = np.column_stack([np.ones(len(found)), np.log1p(found.weight), np.log1p(found.words)])
    lexicon.scale = tuple(_logistic(x, found.label.to_numpy(float), found.label.map(share).to_numpy(float)).tolist())
    terms.unpersist()
    sample.unpersist()
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with the weight found, its words and a score from 0 to 1.

    Null and empty texts hold no weight and get the score of a clean text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    run, kinds = _measure_all(lexicon, ["row"], f"row {rows.schema['row'].dataType.simpleString()}")
    return rows.mapInArrow(run, kinds).withColumn("score", _score(lexicon.scale))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held back from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score(docs, learn(docs, read_table(spark, folder, "labels")))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
