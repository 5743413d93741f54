"""Near-duplicate vectors by cosine similarity, found with spherical-cap filters.

A filter is a direction; a vector passes it if their inner product is high
enough, so close vectors pass the same filters.  The directions form product
codes: after a random rotation the space is cut into a few blocks of dimensions,
each with its own short list of random unit vectors, and a direction is one
choice from each list.  So hundreds of thousands of filters need only a few
thousand vectors, and those that a vector passes are listed without trying all:
partial sums that the best remaining choice can't lift over the threshold are
dropped.  Several codes with rotations of their own even out the luck of a
vector with any one.  Only vectors that share a filter are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import components, stage

BLOCK = 1024
FEW_DIMENSIONS = 32


@dataclass(frozen=True)
class CapFilters:
    """``codes`` times ``size ** blocks`` filters; a vector passes those with an inner product of ``height`` / sqrt(dimensions) or more.

    With the defaults and 64 dimensions a vector passes about 26 filters, and of
    pairs with a cosine of 0.93 about 2 in 1,000 share none; closer pairs share more.
    """

    codes: int = 48
    size: int = 64
    blocks: int = 2
    height: float = 3.5
    seed: int = 7

    def directions(self, code: int, dims: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """A code's rotation and the list of each block; the lists' vectors have length 1 / sqrt(blocks)."""
        rng = np.random.default_rng([self.seed, code])
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        lists = [rng.normal(size=(self.size, len(p))) for p in np.array_split(np.arange(dims), self.blocks) if len(p)]
        return rotation, [x / np.linalg.norm(x, axis=1, keepdims=True) / np.sqrt(len(lists)) for x in lists]

    def passed(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of each filter that each unit vector passes, by row."""
        rows, filters = [], []
        for code in range(self.codes):
            row, found = self._passed(unit, code)
            rows.append(row)
            filters.append(found + code * self.size ** self.blocks)
        rows, filters = np.concatenate(rows), np.concatenate(filters)
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def _passed(self, unit: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        rotation, lists = self.directions(code, unit.shape[1])
        turned = np.split(unit @ rotation, np.cumsum([x.shape[1] for x in lists])[:-1], axis=1)
        scores = [t @ x.T for t, x in zip(turned, lists)]
        ahead = np.cumsum([s.max(1) for s in scores[::-1]], axis=0)[::-1]
        least = np.full(len(unit), self.height / np.sqrt(unit.shape[1]))
        if unit.shape[1] < FEW_DIMENSIONS:
            # caps of that height hold hardly anything here, so the nearest direction counts in any case
            least = np.minimum(least, ahead[0] - 1e-9)
        row = np.flatnonzero(ahead[0] >= least)
        found, total = np.zeros(len(row), np.int64), np.zeros(len(row))
        for i, s in enumerate(scores):
            rest = ahead[i + 1][row] if i + 1 < len(scores) else 0 * total
            reached = total[:, None] + s[row]
            at, choice = np.nonzero(reached + rest[:, None] >= least[row][:, None])
            row, found, total = row[at], found[at] * self.size + choice, reached[at, choice]
        return row, found


def _units(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _filters(code: CapFilters):
    schema = pa.schema([("number", pa.int64()), ("filters", pa.list_(pa.int32()))])

    def run(batches):
        for batch in batches:
            dims = np.diff(batch.column("v").offsets.to_numpy())
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                for begin in range(0, len(part), BLOCK):
                    rows = part.slice(begin, BLOCK)
                    row, found = code.passed(_units(rows.column("v")))
                    ends = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                    yield pa.record_batch([rows.column("number"), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))], schema=schema)

    return run


def _near(unit: np.ndarray, sides: np.ndarray, least: float) -> np.ndarray:
    near = unit @ unit.T >= least
    if sides.any():
        near &= sides[:, None] != sides
    return np.triu(near, 1)


def _compare(least: float):
    """Count the links of vectors within blocks of a filter, or between two blocks of it.

    Two vectors are counted in the lowest filter that both pass, and only there.
    Each row returned is a vector's count in one block; ``other`` names
    neighbours so that all of them together connect what the links connect.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = [table.column(c).to_numpy() for c in ("filter", "label_key", "i", "j")]
        numbers, copies, sides = (table.column(c).to_numpy() for c in ("number", "copies", "side"))
        vectors, lists = (table.column(c).chunk(0) for c in ("v", "filters"))
        dims = np.diff(vectors.offsets.to_numpy())
        keys.append(dims)
        order = np.lexsort(keys)
        changed = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
        begin, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        out = []
        for rows in np.split(order, np.flatnonzero(changed) + 1):
            if len(rows) < 2:
                continue
            near = _near(_units(vectors.take(pa.array(rows))), sides[rows], least)
            if not near.any():
                continue
            linked = np.flatnonzero(near.any(0) | near.any(1))
            rows, near, here = rows[linked], near[np.ix_(linked, linked)], keys[0][rows[0]]
            lower = [flat[begin[r]:begin[r + 1]] for r in rows]
            lower = [x[x < here] for x in lower]
            _, place = np.unique(np.concatenate(lower), return_inverse=True)
            held = np.zeros((len(rows), place.max(initial=0) + 1), np.float32)
            held[np.repeat(np.arange(len(rows)), [len(x) for x in lower]), place] = 1
            near &= held @ held.T < 0.5
            near |= near.T
            counts = near @ copies[rows]
            before = _spanning(near)
            out += [(numbers[r], numbers[rows[b]], c) for r, b, c in zip(rows, before, counts) if c]
        return pa.table({c: pa.array([r[i] for r in out], pa.int64()) for i, c in enumerate(("number", "other", "links"))})

    return run


def _spanning(near: np.ndarray) -> np.ndarray:
    """For each row the neighbour from which a search first reaches it, or itself where the search starts."""
    before = np.full(len(near), -1)
    for start in range(len(near)):
        queue = [start] if before[start] < 0 else []
        before[start] = start if before[start] < 0 else before[start]
        while queue:
            x = queue.pop()
            new = np.flatnonzero(near[x] & (before < 0))
            before[new] = x
            queue += new.tolist()
    return before


def near_vectors(vectors: DataFrame, least: float = 0.93, code: CapFilters = CapFilters()) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more, in double precision.

    ``vectors`` needs vec_id, embedding and label.  Returns one row for each of
    its rows: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (whether it is
    that row).  Vectors that are null, empty, zero, or hold null or non-finite
    components, and those with a null label or id, link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    whole = rows.where(usable)
    # a class of equal vectors goes by a number that its label and vector fix
    classes = stage(whole.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                    .withColumn("number", F.xxhash64("label", "v")).withColumn("label_key", F.xxhash64("label")), "vector-classes")

    passed = stage(classes.select("number", "v").mapInArrow(_filters(code), "number long, filters array<int>"), "vector-filters")
    entries = passed.join(classes.select("number", "label_key"), "number").select("number", "label_key", F.explode("filters").alias("filter"))
    shared = entries.groupBy("label_key", "filter").count().where("count > 1")
    shared = shared.select("label_key", "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = entries.join(shared, ["label_key", "filter"]).withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int"))
    meet = (members.select("number", "label_key", "filter", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("number", "label_key", "filter", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    (F.col("block") > F.col("other")).cast("int").alias("side")))
    meet = stage(meet, "vector-blocks")
    packs = 1 + meet.count() // (8 * BLOCK)
    found = (meet.join(passed, "number").join(classes.select("number", "v", "copies"), "number")
             .groupBy(F.pmod(F.xxhash64("label_key", "filter", "i", "j"), F.lit(packs)).alias("pack"))
             .applyInArrow(_compare(least), "number long, other long, links long"))
    found = stage(found, "vector-links")

    ids = classes.select("number", "first")
    links = (found.where("number <> other").select("number", "other").distinct().join(ids, "number").drop("number")
             .join(ids.select(F.col("number").alias("other"), F.col("first").alias("a")), "other").select("a", F.col("first").alias("b")))
    joined = components(links)
    counts = found.groupBy("number").agg(F.sum("links").alias("links"))
    of_class = (classes.join(counts, "number", "left").join(joined.withColumnRenamed("node", "first"), "first", "left")
                .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component")))
    done = whole.join(of_class, ["label", "v"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return done.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of a label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
