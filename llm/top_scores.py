"""Exact search for the vectors with the highest inner products, by a uniform threshold.

Every vector is cut into parts of its dimensions, kept as lists of their own.
A score is the sum of its partial scores over the lists, so:

1. each list names its best entries for each query, and their exact scores give
   a cutoff that the final results reach too;
2. a vector that reaches the cutoff must reach its even share of it in some list,
   so each list sends the entries that do, and nothing else can matter;
3. the scores of these few are made exact from the whole vectors, and ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import stage

PARTS = 2
QUERY_BLOCK = 2048
ROW_BLOCK = 2048
_ENTRY = pa.schema([("query_id", pa.int64()), ("part", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
_ENTRY_SQL = "query_id long, part int, vec_id long, score long"


class Queries:
    """A block of query vectors, by length, as the tasks need them."""

    def __init__(self, rows: list) -> None:
        self.groups = {}
        for n in {len(r.codes) for r in rows}:
            own = [r for r in rows if len(r.codes) == n]
            self.groups[n] = (np.array([r.vec_id for r in own]), np.array([r.codes for r in own], np.float64).reshape(len(own), n))

    def partial(self, batch: pa.RecordBatch):
        """(query ids, vector ids, part, scores) of each run of list entries with one part and length."""
        lengths, parts = batch.column("length").to_numpy(), batch.column("part").to_numpy()
        for n, (ids, codes) in self.groups.items():
            for part, columns in enumerate(np.array_split(np.arange(n), PARTS)):
                rows = batch.filter(pa.array((lengths == n) & (parts == part)))
                for begin in range(0, len(rows), ROW_BLOCK):
                    block = rows.slice(begin, ROW_BLOCK)
                    x = block.column("codes").flatten().to_numpy().reshape(len(block), len(columns)).astype(np.float64)
                    yield ids, block.column("vec_id").to_numpy(), part, codes[:, columns] @ x.T


def _entries(query, part, vector, score) -> pa.RecordBatch:
    return pa.record_batch([pa.array(query), pa.array(np.full(len(query), part, np.int32)), pa.array(vector), pa.array(score.astype(np.int64))], schema=_ENTRY)


def _best(queries: Queries, k: int):
    def run(batches):
        for batch in batches:
            for ids, vectors, part, scores in queries.partial(batch):
                # one more than k, as a query may meet itself
                top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
                yield _entries(np.repeat(ids, top.shape[1]), part, vectors[top].ravel(), np.take_along_axis(scores, top, 1).ravel())

    return run


def _reaching(queries: Queries, cutoffs: dict[int, int]):
    def run(batches):
        least = {n: np.array([cutoffs.get(i, -np.inf) for i in ids.tolist()]) / PARTS for n, (ids, _) in queries.groups.items()}
        for batch in batches:
            for ids, vectors, part, scores in queries.partial(batch):
                share = next(least[n] for n, g in queries.groups.items() if g[0] is ids)
                q, v = np.nonzero(scores >= share[:, None])
                yield _entries(ids[q], part, vectors[v], scores[q, v])

    return run


def _exact(queries: Queries):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        place = {i: (n, at) for n, (ids, _) in queries.groups.items() for at, i in enumerate(ids.tolist())}
        for batch in batches:
            n_of, at = np.array([place[i] for i in batch.column("query_id").to_pylist()], np.int64).reshape(-1, 2).T
            for n in np.unique(n_of):
                rows = batch.filter(pa.array(n_of == n))
                x = rows.column("codes").flatten().to_numpy().reshape(len(rows), n).astype(np.float64)
                score = np.einsum("ij,ij->i", queries.groups[n][1][at[n_of == n]], x).astype(np.int64)
                yield pa.record_batch([rows.column("query_id"), rows.column("vec_id"), pa.array(score)], schema=schema)

    return run


def top_vectors(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best partners of each vector whose id is divisible by ``every``.

    ``vectors`` needs vec_id and embedding.  A component x counts as
    floor(scale * x); a score is the integer inner product, and ties go to the
    smaller vec_id.  Returns query_id, rank (from 1), vec_id and score, with
    fewer than ``k`` rows where there are fewer candidates.  Null ids and vectors
    that are null, empty or hold null or non-finite components take no part.
    Vectors meet only those of their own length.  An id given more than once
    counts once, with its smallest vector.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
            .where(usable & F.col("vec_id").isNotNull())
            .groupBy("vec_id").agg(F.min(F.transform("v", lambda x: F.floor(x * scale))).alias("codes")))
    rows = stage(rows, "vector-codes")
    # of equal vectors only the first k + 1 ids can be among anyone's best k
    nth = F.row_number().over(Window.partitionBy("codes").orderBy("vec_id"))
    wanted = rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")
    n, cut = F.size("codes"), F.ceil(F.size("codes") / PARTS).cast("int")
    halves = F.array(F.slice("codes", F.lit(1), cut), F.slice("codes", cut + 1, n))
    lists = stage(wanted.select("vec_id", n.alias("length"), F.posexplode(halves).alias("part", "codes")), "vector-lists")

    queries = rows.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = [queries.select(F.col("vec_id").alias("query_id"), F.col("vec_id"), F.lit(0).cast("long").alias("score")).where("false")]
    for b in range(blocks):
        # a block holds about QUERY_BLOCK queries whatever the size of the table
        block = Queries(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect())
        results.append(_search(rows, lists, block, k))
    found = results[0]
    for r in results[1:]:
        found = found.union(r)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, lists: DataFrame, queries: Queries, k: int) -> DataFrame:
    def scored(entries: DataFrame) -> DataFrame:
        pairs = entries.where("query_id <> vec_id").select("query_id", "vec_id").distinct()
        return pairs.join(rows, "vec_id").select("query_id", "vec_id", "codes").mapInArrow(_exact(queries), "query_id long, vec_id long, score long")

    local = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
    best = lists.mapInArrow(_best(queries, k), _ENTRY_SQL).withColumn("nth", F.row_number().over(local)).where(F.col("nth") <= k + 1)
    ranked = scored(best).withColumn("nth", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    cutoffs = {r.query_id: r.score for r in ranked.where(F.col("nth") == k).select("query_id", "score").collect()}
    return stage(scored(lists.mapInArrow(_reaching(queries, cutoffs), _ENTRY_SQL)), "vector-scores")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_vectors(read_table(spark, folder, "embeddings"))
