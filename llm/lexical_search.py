"""Exact ranked word search for a set of items, by two trees that are searched together.

Every item and every document is a point with a coordinate for each term of the
items.  A tree over items and one over the documents of a block keep, in each
node, the maximum of each coordinate below it.  The product of two nodes bounds
every score between their items and documents.  If it doesn't reach the weakest
score that an item below the one node still keeps, the whole pair is dropped.
Otherwise both nodes open, down to single items and documents, whose product is
the score itself.

Each task searches its own documents, and the best of all tasks are ranked.  A
first search of a small share of the documents gives cutoffs that hold for all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import SpanHasher, stage, text_blocks

# Items searched at once, whose terms every task holds, and documents in one tree.
ITEM_BLOCK = 1024
TREE_DOCUMENTS = 4096
# Children of a node in both trees.
FAN_OUT = 8
# One document in so many is searched first, for the cutoffs.
FIRST_SHARE = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters, digits and every byte of a character beyond ASCII.
_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a run of texts, and the place among them where each text starts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _TERM[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    with np.errstate(over="ignore"):
        return SpanHasher(_LOWER[data])(starts, ends), np.searchsorted(starts, offsets)


def _term_rows(known: np.ndarray | None):
    """The number of terms of each text, its distinct terms and their occurrences; only ``known`` ones if given."""

    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                found, begin = terms(data, offsets)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
                if known is not None:
                    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    held = known[place] == found
                    text, found = text[held], place[held]
                order = np.lexsort([found, text])
                text, found = text[order], found[order]
                new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | (np.diff(found.view(np.int64), prepend=0) != 0) | (np.arange(len(text)) == 0))
                ends = pa.array(np.searchsorted(text[new], np.arange(len(offsets))).astype(np.int32))
                yield pa.record_batch([batch.column("id").slice(first, len(offsets) - 1), pa.array(np.diff(begin)), pa.ListArray.from_arrays(ends, pa.array(found[new].view(np.int64))),
                                       pa.ListArray.from_arrays(ends, pa.array(np.diff(new, append=len(text)).astype(np.int32)))], names=["id", "n", "terms", "times"])

    return run


@dataclass
class Node:
    """A node of the item tree: the terms below it, its items and its children."""

    terms: np.ndarray
    items: np.ndarray
    children: list[Node]


def item_tree(items: list[np.ndarray]) -> Node:
    """A tree over items given as their terms; items with common terms lie together as far as their order shows it."""
    order = sorted(range(len(items)), key=lambda i: items[i].tolist())
    level = [Node(items[i], np.array([i]), []) for i in order]
    while len(level) > 1:
        groups = [level[i:i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
        level = [Node(np.unique(np.concatenate([n.terms for n in g])), np.concatenate([n.items for n in g]), g) for g in groups]
    return level[0]


class Search:
    """The best documents of each item so far, over any number of blocks of documents."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int, cutoffs: np.ndarray) -> None:
        self.root, self.weights, self.k = item_tree(items), weights, k
        # a score must reach this to matter
        self.least = cutoffs.copy()
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search documents given by a row of term values each."""
        # documents that are strong in the same terms share nodes, so that their maxima stay low
        order = np.lexsort([-values.max(1, initial=0), (values * self.weights).argmax(1)])
        levels = [values[order]]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT)))
        self._visit(self.root, ids[order], levels, len(levels) - 1, np.arange(len(levels[-1])))

    def _visit(self, node: Node, ids: np.ndarray, levels: list[np.ndarray], depth: int, places: np.ndarray) -> None:
        # whole numbers below 2 ** 53, so products in floating point are exact
        bounds = levels[depth][np.ix_(places, node.terms)] @ self.weights[node.terms]
        reach = bounds >= self.least[node.items].min()
        places, bounds = places[reach], bounds[reach]
        if not len(places):
            return
        if not depth and not node.children:
            self._keep(node.items[0], ids[places], bounds.astype(np.int64))
            return
        if depth:
            places = (places[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            places, depth = places[places < len(levels[depth - 1])], depth - 1
        for child in node.children or [node]:
            self._visit(child, ids, levels, depth, places)

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(x) for x in zip(self.best[item], (ids, scores)))
        first = np.lexsort([ids, -scores])[:self.k]
        self.best[item] = ids[first], scores[first]
        if len(first) == self.k:
            self.least[item] = max(self.least[item], scores[first[-1]])


def _search_rows(items: list[np.ndarray], weights: np.ndarray, k: int, cutoffs: np.ndarray, n_docs: int, n_terms: int):
    def run(batches):
        search = Search(items, weights, k, cutoffs)
        for batch in batches:
            for begin in range(0, len(batch), TREE_DOCUMENTS):
                rows = batch.slice(begin, TREE_DOCUMENTS)
                size, times = rows.column("n").to_numpy(), rows.column("times").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(rows)), np.diff(rows.column("times").offsets.to_numpy()))
                length = 10 + 90 * size * n_docs // n_terms
                values = np.zeros((len(rows), len(weights)))
                values[doc, rows.column("terms").flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                search.add(rows.column("id").to_numpy(), values)
        for item, (ids, scores) in enumerate(search.best):
            yield pa.record_batch([pa.array(np.full(len(ids), item, np.int32)), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    return run


def _block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a block of items, given as rows with ``terms``."""
    spark = docs.sparkSession
    known = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in items]).view(np.uint64))
    places = [np.searchsorted(known, np.array(r.terms, np.int64).view(np.uint64)) for r in items]
    rows = stage(docs.mapInArrow(_term_rows(known), "id long, n long, terms array<long>, times array<int>").where("n > 0"), "item-terms")
    n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(known), np.int64)
    # at most one row for each term of the block
    for place, n in rows.select(F.explode("terms").alias("place")).groupBy("place").count().collect():
        held[place] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.float64)

    def best(of: DataFrame, cutoffs: np.ndarray) -> DataFrame:
        found = of.where("id is not null and size(terms) > 0").mapInArrow(_search_rows(places, weights, k, cutoffs, n_docs, n_terms), "item int, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    cutoffs = np.ones(len(items))
    for item, score in best(rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), cutoffs).where(F.col("rank") == k).select("item", "score").collect():
        cutoffs[item] = max(score, 1)
    names = spark.createDataFrame([(i, r.id) for i, r in enumerate(items)], "item int, item_id long")
    return best(rows, cutoffs).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case.  A term
    weighs more the fewer documents hold it, and its occurrences count less the
    longer the document.  Scores are whole numbers; those of 0 are left out, so an
    item may have fewer than ``k`` rows, and one without terms has none.  Ties go
    to the smaller doc_id.  Null texts have no terms.  A repeated document counts
    and ranks once for each row; one without an id counts but isn't returned.  An
    item_id given more than once stands for its smallest text.

    Items are searched in blocks of ``ITEM_BLOCK``, each over all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    wanted = items.groupBy(F.col("item_id").cast("long").alias("id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    wanted = stage(wanted.mapInArrow(_term_rows(None), "id long, n long, terms array<long>, times array<int>").where("n > 0"), "search-items")
    blocks = -(-wanted.count() // ITEM_BLOCK)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for b in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).select("id", "terms").collect()
        if rows:
            found = found.union(_block(texts, rows, k))
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
