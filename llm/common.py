"""Shared pieces of the corpus operators: staging, row keys, text bytes, hashing, components."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelake.session import scratch_path

BLOCK_BYTES = 1 << 21
BATCH_BYTES = 1 << 22
SEED = 0x9E3779B97F4A7C15
# Where each staged table lies.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands Python workers a few megabytes of rows at a time.

    By default a batch may hold 64 MB, which each task keeps on both sides of the transfer.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage with a compressed copy that outlives lost executors and
    that later steps can scan more than once, column by column.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _folders[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Delete the folders of staged tables that nothing will read again."""
    for df in staged:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that stand for a row: equal rows share them, nulls included."""
    cols = [F.col(c) for c in columns]
    return [F.xxhash64(*cols).alias("k1"), F.xxhash64(F.lit(1), *reversed(cols)).alias("k2")]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth kept back from training; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row, the bytes (uint8) and the offsets of the rows in
    them.  Null texts are empty; a row longer than ``limit`` is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class SpanHasher:
    """64-bit hashes of byte spans of a text from running sums, in constant time for each span."""

    _values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(SEED))
    _base = 0x5851F42D4C957F2D
    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    @classmethod
    def powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers[0]) < n:
            with np.errstate(over="ignore"):
                cls._powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                                    for b in (cls._base, pow(cls._base, -1, 1 << 64)))
        return cls._powers

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = self.powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph given as links between two ids.

    Returns (node, component) for every linked node; the component is its
    smallest node.  Stars are merged in alternation: each node's larger
    neighbours, then its smaller ones, move to the smallest neighbour.  Only
    minima are aggregated, so a hub with many links stays a plain join key.
    """
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")

    def state(df: DataFrame) -> tuple:
        # the xor of hashes and the count tell whether a pass changed the edges
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    before, after = None, state(edges)
    while after != before and after[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u")
        edges = stage(smaller.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")).where("u > v")
                      .union(lowest.select("u", F.col("m").alias("v"))).distinct(), "stars")
        before, after = after, state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Whole texts (doc_id, text, label) to learn ``label`` from, about ``per_class`` documents for each value at most.

    Documents held back for testing are left out, as are null labels.  The
    choice follows a hash of doc_id, so it is the same in every run.  A document
    labelled twice counts with its smaller label.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    share = known.groupBy("label").agg((F.lit(per_class) / F.count("*")).alias("share"))
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # one row for each class, and then about per_class rows for each, bound what is broadcast
    chosen = known.join(F.broadcast(share), "label").where(luck < F.col("share")).select("doc_id", "label")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
