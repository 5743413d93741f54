"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin has a value; so has each
cell of a few pairs of features.  The score is the sum of these values, so it
can be read off tables.  Training goes round the features in a cycle: each turn
fits a tree of at most two cuts to what is still unexplained and adds a small
part of it to the feature's table.  Then the pairs that explain most of the rest
get tables in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import SpanHasher, held_out, text_blocks, training_sample

FEATURES = ("words", "word_length", "short_words", "long_words", "capitals", "digits", "marks", "symbols", "symbol_kinds", "lines", "distinct_words", "repeated_pairs")
BINS, CELLS, PAIRS, TURNS, RATE = 32, 8, 8, 150, 0.1
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [32, 9, 10, 11, 12, 13])
_CAPITAL, _DIGIT = (_BYTE >= 65) & (_BYTE < 91), (_BYTE >= 48) & (_BYTE < 58)
_MARK = np.isin(_BYTE, list(b".,;:'\"-?()"))
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~_MARK & ~_DIGIT & ~np.char.isalpha(np.array([chr(b) for b in range(256)]))


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text of a run; an empty text has zeros."""
    n = len(offsets) - 1
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    size = ends - starts

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])

    length, some = np.maximum(np.diff(offsets), 1), np.maximum(words, 1)
    with np.errstate(over="ignore"):
        hashes = SpanHasher(data)(starts, ends)
        pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    distinct, repeated, kinds = np.zeros(n), np.zeros(n), np.zeros(n)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b > a:
            distinct[i] = len(np.unique(hashes[a:b])) / np.sqrt(b - a)
        if b - a > 1:
            repeated[i] = 1 - len(np.unique(pairs[a:b - 1])) / (b - a - 1)
        kinds[i] = np.count_nonzero(np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256)[_SYMBOL])
    columns = [np.log1p(words), per_text(size, bounds) / some, per_text(size < 4, bounds) / some, per_text(size > 12, bounds) / some,
               per_text(_CAPITAL[data], offsets) / length, per_text(_DIGIT[data], offsets) / length, per_text(_MARK[data], offsets) / length,
               per_text(_SYMBOL[data], offsets) / length, kinds, per_text(data == 10, offsets) / some, distinct, repeated]
    return np.column_stack(columns)


def _tree(gradient: np.ndarray, weight: np.ndarray, cuts: int = 2) -> np.ndarray:
    """The values by bin of the best tree with up to ``cuts`` cuts, from sums by bin."""
    value, parts = np.zeros(len(gradient)), [(0, len(gradient))]
    for _ in range(cuts):
        best = (1e-9, None, None)
        for a, b in parts:
            g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b]) + 1
            gain = g[:-1] ** 2 / h[:-1] + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 2) - g[-1] ** 2 / h[-1]
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (a, b), a + int(gain.argmax()) + 1)
        if best[1]:
            parts.remove(best[1])
            parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in parts:
        value[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return value


def _cross(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values by cell) of the best pair of cuts, one along each axis of a square table."""
    def quadrants(x):
        c = x.cumsum(0).cumsum(1)
        a, right, below, everything = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([a, right - a, below - a, everything - right - below + a])

    g, h = quadrants(gradient), quadrants(weight) + 1
    gain = (g ** 2 / h).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    v, out = (g / h)[:, i, j], np.zeros_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = v
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Bin edges by feature, a table of values for each, and tables for pairs of features on coarser bins."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        if self.edges:
            bins = self.bins(x)
            coarse = bins * CELLS // BINS
            total += sum(t[bins[:, i]] for i, t in enumerate(self.tables))
            total += sum((t[coarse[:, i], coarse[:, j]] for (i, j), t in self.pairs.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> AdditiveModel:
        """Boosted on rows ``x`` with outcomes ``y`` (0 or 1) that count ``w`` times."""
        share = np.clip((w @ y + 0.5) / (w.sum() + 1), 1e-3, 1 - 1e-3) if len(y) else 0.5
        model = cls(float(np.log(share / (1 - share))))
        if len(np.unique(y)) < 2:
            return model
        model.edges = [np.quantile(c, np.arange(1, BINS) / BINS) for c in x.T]
        model.tables = [np.zeros(BINS) for _ in x.T]
        bins = model.bins(x)
        total = np.full(len(x), model.start)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return w * (y - p), w * p * (1 - p)

        for _ in range(TURNS):
            for i, table in enumerate(model.tables):
                g, h = rest()
                step = RATE * _tree(np.bincount(bins[:, i], g, BINS), np.bincount(bins[:, i], h, BINS))
                table += step
                total += step[bins[:, i]]
        coarse = bins * CELLS // BINS
        cells = {(i, j): coarse[:, i] * CELLS + coarse[:, j] for i in range(x.shape[1]) for j in range(i)}

        def cross(cell):
            g, h = rest()
            return _cross(*(np.bincount(cell, v, CELLS * CELLS).reshape(CELLS, CELLS) for v in (g, h)))

        chosen = sorted(cells, key=lambda p: -cross(cells[p])[0])[:PAIRS]
        model.pairs = {p: np.zeros((CELLS, CELLS)) for p in chosen}
        for _ in range(TURNS // 3):
            for p, table in model.pairs.items():
                step = RATE * cross(cells[p])[1]
                table += step
                total += step.ravel()[cells[p]]
        return model


def _measure(batches):
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            x = features(data, offsets)
            yield pa.record_batch([batch.column("label").slice(first, len(x)), *map(pa.array, x.T)], names=["label", *FEATURES])


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 8000) -> AdditiveModel:
    """A model from at most ``per_class`` documents with quality = 1 and as many with 0, weighted by how common each is."""
    known = labels.where("quality in (0, 1)").where(~held_out())
    sample = training_sample(docs, known, "quality", per_class).select(F.col("label").cast("double").alias("label"), "text")
    found = sample.mapInArrow(_measure, ", ".join(f"{c} double" for c in ("label", *FEATURES))).toPandas().sort_values(["label", *FEATURES])
    y = found.label.to_numpy()
    share = {float(r.quality): r["count"] / max((y == r.quality).sum(), 1) for r in known.groupBy("quality").count().collect()}
    return AdditiveModel.fit(found[list(FEATURES)].to_numpy(), y, np.array([share[v] for v in y]))


def _rate(model: AdditiveModel):
    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                yield pa.record_batch([batch.column("row").slice(first, len(offsets) - 1), pa.array(model.score(features(data, offsets)))], names=["row", "score"])

    return run


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with its quality from 0 to 1; null texts count as empty."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_rate(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them is held back from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score(docs, learn(docs, read_table(spark, folder, "labels")))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
