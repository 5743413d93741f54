"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``width`` bytes that also starts elsewhere is
found, in the same text or another, without a global suffix array.

1. Each window of ``width`` bytes picks an anchor, the lowest-hashed short gram
   in it.  Equal windows pick equal anchors at equal places, so windows can only
   repeat where anchors do.  Consecutive windows share an anchor, which makes one
   row, and one stretch of text, for about ``width / 2`` windows.
2. Stretches whose anchor occurs once are done, and equal stretches repeat as a whole.
3. The others are aligned at their anchors and sorted together column by column:
   each round puts one more symbol in front of every stretch, and a stable sort of
   these symbols (the Burrows-Wheeler transform of the collection so far) gives the
   next order and the next common prefixes.  A window repeats if a neighbour in
   that order shares ``width`` symbols with it.

A task sorts many small groups at once.  Groups of more than ``crowd`` different
stretches would grow with the corpus; their windows are hashed and counted instead,
where what neighbouring windows have in common occurs again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import BLOCK_BYTES, SpanHasher, in_small_batches, mix, row_key, stage, text_blocks

GRAM = 16
PLACE_BITS = 24
PACK = 16384
SLOT = 48


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, anchor's place, anchor, content) of each stretch of windows with one anchor."""
    if len(data) < width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    with np.errstate(over="ignore"):
        n = len(data) - GRAM + 1
        low, high = (np.ndarray((n,), "<u8", data, offset=o, strides=(1,)) for o in (0, 8))
        gram = mix(low * np.uint64(0x9E3779B97F4A7C15) + mix(high + np.uint64(1)))
        place = np.uint64((1 << PLACE_BITS) - 1)
        at = sliding_min((gram & ~place) | np.arange(n, dtype=np.uint64), width - GRAM + 1) & place
        whole = np.ones(len(at) + 2, bool)
        whole[[0, -1]] = False
        for o in offsets[1:-1].tolist():
            whole[1 + max(0, o - width + 1):1 + min(o, len(at))] = False
        moved = at[1:] != at[:-1]
        inside = whole[1:-1]
        first = np.flatnonzero(inside & (~whole[:-2] | np.concatenate([[True], moved])))
        last = np.flatnonzero(inside & (~whole[2:] | np.concatenate([moved, [True]])))
        anchor = at[first].astype(np.int64)
        return np.searchsorted(offsets, first, "right") - 1, first, last, anchor, gram[anchor], SpanHasher(data)(first, last + width)


def _find_stretches(width: int):
    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("anchor", pa.int64()), ("content", pa.int64()),
                        ("first", pa.int64()), ("last", pa.int64()), ("at", pa.int64())])

    def run(batches):
        for batch in batches:
            k1, k2 = (batch.column(c).to_numpy() for c in ("k1", "k2"))
            for row, data, offsets in text_blocks(batch.column("text")):
                # a long text is cut into pieces that overlap by all but one byte of a window
                step = max(BLOCK_BYTES, 2 * width) if len(offsets) == 2 else len(data) + 1
                for begin in range(0, max(len(data), 1), step):
                    piece = data[begin:begin + step + width - 1]
                    bounds = offsets if step > len(data) else np.array([0, len(piece)])
                    text, first, last, at, anchor, content = stretches(piece, bounds, width)
                    base = begin - bounds[text]
                    text = text + row
                    yield pa.record_batch([pa.array(k1[text]), pa.array(k2[text]), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                                           pa.array(first + base), pa.array(last + base), pa.array(at + base)], schema=schema)

    return run


def _cut_stretches(width: int):
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("copied", pa.bool_()), ("left", pa.int64()), ("windows", pa.int64()), ("symbols", pa.binary())])

    def run(batches):
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data, wanted = text.as_py().encode(), wanted.as_py()
                for begin in range(0, len(wanted), 4096):
                    part = wanted[begin:begin + 4096]
                    yield pa.record_batch([[w["anchor"] for w in part], [w["content"] for w in part], [w["copied"] for w in part],
                                           [w["at"] - w["first"] for w in part], [w["last"] - w["first"] + 1 for w in part],
                                           [data[w["first"]:w["last"] + width] for w in part]], schema=schema)

    return run


def repeated_windows(group: np.ndarray, left: np.ndarray, windows: np.ndarray, symbols: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last window of each stretch that another stretch of its group holds too; -1 if none.

    ``group`` is in order.  Stretches are aligned at their anchors, ``left`` bytes after their start.
    """
    many, reach = len(group), width - GRAM + 1
    columns = np.zeros((reach + width, many), np.int16)
    for i, s in enumerate(symbols):
        s = np.frombuffer(s.as_buffer(), np.uint8)
        columns[reach - left[i]:reach - left[i] + len(s), i] = s
        columns[reach - left[i]:reach - left[i] + len(s), i] += 1
    order = np.arange(many)
    common = np.zeros(many + 1, np.int64)
    common[1:-1] = np.where(group[1:] == group[:-1], width, 0)  # before the first round all are empty, hence alike
    lowest, highest = np.full(many, -1), np.full(many, -1)
    key = group.astype(np.int64) * 512
    for j in range(len(columns) - 1, -1, -1):
        front = key + columns[j][order]
        moved = np.argsort(front, kind="stable")
        front = front[moved]
        order = order[moved]
        alike = np.flatnonzero(front[1:] == front[:-1])
        following = np.zeros(many + 1, np.int64)
        if len(alike):
            spans = np.stack([moved[alike] + 1, moved[alike + 1] + 1], 1).ravel()
            following[alike + 1] = np.minimum(np.minimum.reduceat(common, spans)[::2] + 1, width)
        common = following
        if j <= reach:
            found = order[np.maximum(common[:-1], common[1:]) >= width]
            at = j - reach + left[found]
            inside = (at >= 0) & (at < windows[found])
            found, at = found[inside], at[inside]
            lowest[found] = at
            highest[found] = np.maximum(highest[found], at)
    return lowest, highest


def _sort_columns(width: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor").combine_chunks()
        _, group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)
        low, high = repeated_windows(group, table.column("left").to_numpy(), table.column("windows").to_numpy(), table.column("symbols").combine_chunks(), width)
        found = table.select(["anchor", "content"]).append_column("low", pa.array(low)).append_column("high", pa.array(high))
        return found.filter(pa.array(low >= 0))

    return run


def _hash_cores(width: int):
    """Hashes of what all windows in each run of SLOT places around the anchor have in common (core) and cover (hull)."""
    schema = pa.schema([(c, pa.int64()) for c in ("anchor", "content", "slot", "core", "hull", "low", "high")])

    def run(batches):
        for batch in batches:
            out = []
            for anchor, content, left, n, symbols in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "left", "windows", "symbols"))):
                # a window that starts ``back`` bytes before the anchor lies in slot back // SLOT
                slots = np.arange((left - n + 1) // SLOT, left // SLOT + 1)
                start = left - slots * SLOT
                low, high = np.maximum(start - SLOT + 1, 0), np.minimum(start, n - 1)
                hashed = SpanHasher(np.frombuffer(symbols, np.uint8))
                core, hull = (hashed(a, b).view(np.int64) for a, b in ((start, start - SLOT + 1 + width), (low, high + width)))
                out += [(anchor, content, *r) for r in zip(*(c.tolist() for c in (slots, core, hull, low, high)))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)], schema=schema)

    return run


def _hash_windows(width: int):
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("at", pa.int64()), ("h", pa.int64())])

    def run(batches):
        for batch in batches:
            for anchor, content, left, symbols, slots in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "left", "symbols", "slots"))):
                data = np.frombuffer(symbols, np.uint8)
                at = np.arange(len(data) - width + 1)
                at = at[np.isin((left - at) // SLOT, slots)]
                h = SpanHasher(data)(at, at + width).view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(at), anchor)), pa.array(np.full(len(at), content)), pa.array(at), pa.array(h)], schema=schema)

    return run


def repeated_spans(docs: DataFrame, width: int = 400, crowd: int = 256) -> DataFrame:
    """Where texts of ``docs`` (k1, k2, text) hold strings of ``width`` bytes that occur elsewhere too.

    Returns k1, k2, and the byte range ``start`` to ``end`` of each find; ranges may overlap.
    """
    found = stage(docs.mapInArrow(_find_stretches(width), "k1 long, k2 long, anchor long, content long, first long, last long, at long"), "stretches")
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("lo"), F.max("content").alias("hi")).where("n > 1")
    # written first, so that the join is a stage of its own, in which a frequent anchor can be split over tasks
    again = stage(again.select("anchor", F.expr("lo = hi").alias("same")), "anchors")
    found = stage(found.join(again, "anchor"), "repeated-anchors")
    span = [F.col("first").alias("start"), (F.col("last") + width).alias("end")]
    alike = found.where("same").select("k1", "k2", *span)

    # one stretch for each content, and whether there are more
    by_content = Window.partitionBy("anchor", "content").orderBy("k1", "k2", "first")
    single = (found.where("not same").withColumn("nth", F.row_number().over(by_content)).where("nth <= 2")
              .withColumn("copied", F.lead("nth").over(by_content).isNotNull()).where("nth = 1").drop("nth", "same"))
    wanted = single.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "content", "copied", "first", "last", "at")).alias("wanted"))
    texts = stage(docs.join(wanted, ["k1", "k2"]).select("text", "wanted")
                  .mapInArrow(_cut_stretches(width), "anchor long, content long, copied boolean, left long, windows long, symbols binary"), "stretch-texts")

    crowded = texts.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")
    packs = 1 + texts.count() // PACK
    ranges = (texts.join(crowded, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs)).alias("pack"))
              .applyInArrow(_sort_columns(width), "anchor long, content long, low long, high long"))
    # in a large group, places whose hull occurs again repeat as a whole; one stretch stands for them, and its windows
    # are hashed one by one only where the core also occurs in another hull
    large = texts.join(crowded, "anchor").select("anchor", "content", "left", "windows", "symbols")
    cores = stage(large.mapInArrow(_hash_cores(width), "anchor long, content long, slot long, core long, hull long, low long, high long"), "window-cores")
    place = ["anchor", "slot", "core"]
    hulls = stage(cores.groupBy(*place, "hull").agg(F.min("content").alias("content"), F.count("*").alias("copies")), "window-hulls")
    alike_hulls = cores.join(hulls.where("copies > 1").select(*place, "hull"), [*place, "hull"]).select("anchor", "content", "low", "high")
    again = hulls.groupBy(*place).count().where("count > 1").drop("count")
    slots = hulls.join(again, place).groupBy("anchor", "content").agg(F.collect_list("slot").alias("slots"))
    windows = stage(large.join(slots, ["anchor", "content"]).select("anchor", "content", "left", "symbols", "slots").mapInArrow(_hash_windows(width), "anchor long, content long, at long, h long"), "crowded-windows")
    counted = windows.groupBy("anchor", "h").count().where("count > 1").select("anchor", "h")
    ranges = ranges.union(windows.join(counted, ["anchor", "h"]).groupBy("anchor", "content").agg(F.min("at").alias("low"), F.max("at").alias("high"))).union(alike_hulls)
    whole = texts.where("copied").select("anchor", "content", F.lit(0).cast("long").alias("low"), (F.col("windows") - 1).alias("high"))
    ranges = ranges.union(whole).groupBy("anchor", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    # written first too: a passage that many texts share is split over tasks in the join
    ranges = stage(ranges, "stretch-ranges")
    partly = found.where("not same").join(ranges, ["anchor", "content"]).select("k1", "k2", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + width).alias("end"))
    return alike.union(partly)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Byte ranges joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for s in sorted((s["start"], s["end"]) for s in spans or []):
        if out and s[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]))
        else:
            out.append(s)
    return out


def _remove(batches):
    schema = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, cut = (text.as_py() or "").encode(), merged(spans.as_py())
            edges = [0, *(x for s in cut for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(kept), len(cut), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        columns = [pa.array([r[i] for r in out], f.type) for i, f in enumerate(schema)]
        yield pa.record_batch([batch.column("row"), *columns], names=["row", *schema.names])


def remove_repeats(docs: DataFrame, width: int = 400, crowd: int = 256) -> DataFrame:
    """Texts without the bytes of any string of ``width`` bytes that also starts elsewhere.

    ``docs`` needs doc_id and text.  Returns for each of its rows the row itself
    (``row``, a struct), n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 (of the bytes that are left) and kept, those bytes as text
    without characters that were cut in half.  All copies of a passage go.  A
    null text is empty, and texts shorter than ``width`` stay whole.  A row
    given twice is two texts.
    """
    keys = row_key("doc_id", "text")
    docs = in_small_batches(docs)
    texts = docs.where(F.octet_length("text") >= width).select(*keys, F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts, width, crowd).groupBy("k1", "k2", "start").agg(F.max("end").alias("end"))
    spans = spans.groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    packed = docs.select(*keys, F.struct("*").alias("row")).join(spans, ["k1", "k2"], "left").select("row", F.col("row.text").cast("string").alias("text"), "spans")
    kind = packed.select("row").schema["row"].dataType.simpleString()
    return packed.mapInArrow(_remove, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated passages of 400 bytes or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
