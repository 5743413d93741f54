"""Language identification by how well each language's statistics compress a text.

Prediction by partial matching: for each language a tree of contexts of up to
three symbols predicts the next symbol.  A context predicts what it has seen in
proportion to its counts, and keeps an escape probability for the rest, which
the context one symbol shorter divides in the same way, down to an even guess.
The statistics are frozen after training, so the code length of a text under a
language is an exact sum, and the shortest code names the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import held_out, in_small_batches, text_blocks, training_sample

UNKNOWN = "und"
# Letters fold to lower case, bytes of other scripts stay, and all else is the gap between words.
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[128:] = np.arange(27, 155)
_ALPHABET = 155


def symbols(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, number of the context before each, start of each text); gaps are one symbol long.

    ``codes`` numbers the alphabet in use; a context is the number formed by the three symbols before.
    """
    s = _SYMBOLS[data]
    keep = np.ones(len(s), bool)
    keep[1:] = (s[1:] > 0) | (s[:-1] > 0)
    # a gap at the edge of two texts belongs to both
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.concatenate([[0], np.cumsum(keep)])[offsets]
    s = codes[s[keep]]
    size = codes.max() + 1
    context = np.zeros(len(s), np.int64)
    for back in (3, 2, 1):
        before = np.concatenate([np.zeros(min(back, len(s)), np.int64), s[:-back]])
        for i in range(back):
            first = starts[:-1] + i
            before[first[first < len(s)]] = 0
        context = context * size + before
    return s, context, starts


@dataclass
class ContextTrees:
    """Frozen statistics of several languages over one alphabet."""

    languages: list[str]
    codes: np.ndarray
    node: np.ndarray  # the deepest known context for each three symbols
    bits: np.ndarray  # code length by context and symbol, for every language

    @classmethod
    def fit(cls, grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str], least: int = 4) -> ContextTrees:
        """From counts of four-symbol grams; contexts seen fewer than ``least`` times are left out."""
        parts = [grams // _ALPHABET ** p % _ALPHABET for p in (3, 2, 1, 0)]
        used = np.unique(np.concatenate([[0], *parts]))
        codes = np.full(_ALPHABET, len(used))  # symbols never seen share the last number
        codes[used] = np.arange(len(used))
        size, n = len(used) + 1, len(languages)
        a, b, c, d = (codes[p] for p in parts)
        # row 0 is the even guess; rows for contexts of none, one, two and three symbols follow
        table = np.full((1, size, n), 1 / size)
        deepest = np.zeros(1, np.int64)
        for depth, context in enumerate((np.zeros_like(c), c, b * size + c, (a * size + b) * size + c)):
            known = np.flatnonzero(np.bincount(context, counts, size ** depth) >= least)
            place = np.full(size ** depth, -1)
            place[known] = np.arange(len(known))
            at = place[context]
            held = np.zeros((len(known), size, n))
            np.add.at(held, (at[at >= 0], d[at >= 0], language[at >= 0]), counts[at >= 0])
            total, kinds = held.sum(1, keepdims=True), (held > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            shorter = size ** max(depth - 1, 0)
            p = np.where(held > 0, held / np.maximum(total + kinds, 1), escape * table[deepest[known % shorter]])
            deepest = np.where(place >= 0, place + len(table), deepest[np.arange(size ** depth) % shorter])
            table = np.concatenate([table, p])
        return cls(languages, codes, deepest.astype(np.int32), -np.log2(table).astype(np.float32).reshape(-1, n))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes under each language."""
        s, context, starts = symbols(data, offsets, self.codes)
        size = self.codes.max() + 1
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            bits = self.bits[self.node[context].astype(np.int64) * size + s]
            out[filled] = np.add.reduceat(bits, starts[filled], axis=0, dtype=np.float64)
        return out


def _count_grams(batches):
    schema = pa.schema([("label", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            s, context, starts = symbols(data, offsets, np.arange(_ALPHABET))
            labels = np.array(batch.column("label").slice(first, len(offsets) - 1).to_pylist(), object)
            owner = np.repeat(np.arange(len(labels)), np.diff(starts))
            for label in set(labels):
                grams, n = np.unique((context * _ALPHABET + s)[(labels == label)[owner]], return_counts=True)
                yield pa.record_batch([pa.array([label] * len(grams), pa.string()), pa.array(grams), pa.array(n.astype(np.int64))], schema=schema)


def learn(docs: DataFrame, per_language: int = 2000) -> ContextTrees | None:
    """Statistics from at most ``per_language`` documents of each value of lang; None without any."""
    sample = training_sample(docs, docs.withColumn("lang", F.col("lang").cast("string")), "lang", per_language)
    counted = sample.select("label", "text").mapInArrow(_count_grams, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    if not len(counted):
        return None
    languages = sorted(counted.label.unique())
    language = np.searchsorted(np.array(languages, object), counted.label.to_numpy(object))
    return ContextTrees.fit(counted.gram.to_numpy(), language, counted.n.to_numpy().astype(float), languages)


def _predict(trees: ContextTrees | None):
    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                lettered = rows.column("lettered").to_numpy(zero_copy_only=False)
                if trees is None:
                    names, score = [UNKNOWN] * len(rows), np.zeros(len(rows))
                else:
                    bits = trees.code_lengths(data, offsets)
                    best = bits.argmin(1)
                    score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                    names = [trees.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                    score = np.where(lettered, score, 0.0)
                yield pa.record_batch([rows.column("row"), pa.array(names, pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with lang_pred and score.

    The score is the language's share among those learnt, from 0 to 1, given the
    code lengths of the whole text.  Texts that are null or have no letter are
    ``und`` with score 0, as is every text if no language was learnt.  Equal code
    lengths go to the language first in order.
    """
    text = F.col("text").cast("string")
    rows = in_small_batches(docs).select(F.struct("*").alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(trees), f"row {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held back from training."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
