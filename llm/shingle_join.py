"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Documents whose shingle sets are equal form classes, and
only one document of each class is compared.  Two sets similar enough differ
in a bounded number of shingles, so when the hash universe is cut into more
segments than that, some segments must agree: each set is indexed by what
falls into each segment, and only sets that share an entry are compared.

A size band fixes the cut for both sides of a pair.  Within a band the cheaper
of two allocations is taken.  *Equal* segments are indexed as they are, and each
tolerates no difference.  *Neighbour* segments are also indexed with each single
shingle left out, and tolerate one difference, so half as many segments do.
Nearly empty segments agree by chance and are not indexed.  Some segments more
than needed are cut to make up for them; a set in which too many are empty is
cut once more in another way, and so is every set that could match it only there.

Most entries belong to one set alone.  So entries first meet as short hashes,
packed by hash range for whole runs of documents, and only those that different
sets hold become rows.  Two entries that fall on one hash cost a comparison.

Candidates are told apart by parity sketches before whole sets travel.  Two
sketches differ in no more bits than their sets do in shingles, so a pair whose
sketches are too far apart is refused without error, for about a thirtieth of the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import BLOCK_BYTES, SpanHasher, components, discard, in_small_batches, mix, stage, text_blocks

BAND = 1.25
CUTS = 12
# Shingles that documents compared at once hold, as whole sets and as sketches.
BLOCK_SHINGLES = 1 << 16
SKETCH_BLOCK_SHINGLES = 1 << 20
# Shingles of all documents for each range of entry hashes, which one task holds.
RANGE_SHINGLES = 1 << 19
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text in a run of texts.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer than ``width`` words has one shingle, the whole
    sequence; a text without words has none.
    """
    with np.errstate(over="ignore"):
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
        words = SpanHasher(_LOWER[data])(starts, ends)
        bounds = np.searchsorted(starts, offsets)
        shingles = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(shingles)]
        shingles = mix(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + w)
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _too_many_idle(segments: int, spare: int, size: int, neighbours: bool) -> float:
    """About how often a set of ``size`` leaves ``spare`` segments or more nearly empty."""
    p = 1 / segments
    idle = segments * ((1 - p) ** size + neighbours * size * p * (1 - p) ** (size - 1))
    return 1 - sum(math.exp(k * math.log(idle) - idle - math.lgamma(k + 1)) for k in range(spare)) if idle > 0 else 0.0


@lru_cache(4096)
def allocation(band: int, num: int, den: int) -> tuple[int, bool, int]:
    """(segments, neighbours, spare) for pairs whose larger set lies in the band.

    ``spare`` segments at least agree, whatever the differences spoil.  The cost
    of an allocation is the number of entries that a set gets.
    """
    # the smaller set of a pair may lie below the band, and fills as few segments as its size allows
    low, high = math.ceil(BAND ** band * num / den), BAND ** (band + 1)
    # |A ∩ B| >= t |A ∪ B| leaves at most (|A| + |B|) (1 - t) / (1 + t) shingles in one set only
    differing = int(2 * high * (den - num) / (den + num) + 1e-9)
    if not differing:
        return 0, False, 1
    options = []
    for neighbours in (False, True):
        spoilt, spare = differing // 2 if neighbours else differing, 1
        while _too_many_idle(spoilt + spare, spare, low, neighbours) > 0.25 and spare < low:
            spare += 1 + spare // 16
        again = _too_many_idle(spoilt + spare, spare, low, neighbours)
        options.append(((spoilt + spare + low * neighbours) / (1 - min(again, 0.99)), spoilt + spare, neighbours, spare))
    return min(options)[1:]


def index_entries(shingles: np.ndarray, num: int, den: int) -> np.ndarray:
    """The index entries of a set, for each size band in which the larger set of a pair may lie."""
    n, out = len(shingles), []
    band = max(int(math.log(max(n, 1)) / math.log(BAND)) - 1, 0)
    while n and BAND ** band * num <= n * den:
        if BAND ** (band + 1) > n:
            out += _band_entries(shingles, band, *allocation(band, num, den))
        band += 1
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _band_entries(shingles: np.ndarray, band: int, segments: int, neighbours: bool, spare: int) -> list[np.ndarray]:
    out = []
    with np.errstate(over="ignore"):
        for cut in range(CUTS if segments else 0):
            placed = shingles if not cut else np.sort(mix(shingles + np.uint64(cut)))
            sums = np.zeros(len(placed) + 1, np.uint64)
            np.cumsum(mix(placed), out=sums[1:])
            place = ((placed >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            edges = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
            whole = sums[edges[1:]] - sums[edges[:-1]]
            tag = mix(np.uint64((band * CUTS + cut) << 32) + np.arange(segments, dtype=np.uint64))
            size = np.diff(edges)
            idle = size <= neighbours
            # a segment of one shingle meets one of two that leaves the other out
            out.append(mix(whole[size > 0] + tag[size > 0]))
            if neighbours:
                keep = place[~idle[place]]
                out.append(mix(whole[keep] - mix(placed[~idle[place]]) + tag[keep]))
            if np.count_nonzero(idle) < spare:
                return out
        if segments:
            # hardly any set gets here, and those that do meet in one place
            out.append(mix(np.array([band], np.uint64)))
    return out


def set_hashes(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two hashes that equal sets share."""
    with np.errstate(over="ignore"):
        return mix(shingles).sum(dtype=np.uint64), mix(shingles * np.uint64(5) + np.uint64(1)).sum(dtype=np.uint64)


def _features(width: int):
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("sketch", pa.binary())])

    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, width))
                h = np.array([set_hashes(s) for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
                yield pa.record_batch([batch.column("id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(h[:, 0]), pa.array(h[:, 1]),
                                       pa.array([parity_sketch(s).tobytes() if len(s) else b"" for s in sets], pa.binary())], schema=schema)

    return run


_PACK = pa.schema([("range", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()), ("sets", pa.binary())])
_SHARED = pa.schema([("entry", pa.int64()), ("h1", pa.int64())])


def _packed_entries(width: int, num: int, den: int, ranges: int):
    """The index entries of runs of documents, one pack for each range of their hashes.

    A pack holds an entry once, as four bytes and the number of a set that has
    it.  Entries that several sets of the run hold are known to be shared, and
    these sets go into packs of their own, which have no range.
    """

    def run(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text"), 2 * BLOCK_BYTES):
                sets = {set_hashes(s)[0]: s for s in shingle_sets(data, offsets, width) if len(s)}
                entries = [index_entries(s, num, den) for s in sets.values()]
                entry = np.concatenate([np.zeros(0, np.uint64), *entries])
                owner = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(e) for e in entries])
                place, key = (entry % np.uint64(ranges)).astype(np.int64), (entry >> np.uint64(32)).astype(np.uint32)
                order = np.lexsort([key, place])
                place, key, owner = place[order], key[order], owner[order]
                new = np.append(True, (np.diff(place) != 0) | (np.diff(key) != 0))[:len(key)]
                shared = ~new
                shared[:-1] |= ~new[1:]
                names = np.array(list(sets), np.uint64)
                rows = [(-1 - int(names[0] % np.uint64(ranges)), (place << 32 | key)[shared].tobytes(), owner[shared].tobytes(), names.tobytes())] if shared.any() else []
                place, key, owner = place[new], key[new], owner[new]
                edges = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
                for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    # sorted keys in planes of bytes, and only the sets in use, compress well
                    used, own = np.unique(owner[i:j], return_inverse=True)
                    rows.append((int(place[i]), key[i:j].view(np.uint8).reshape(-1, 4).T.tobytes(), own.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32).tobytes(), names[used].tobytes()))
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), _PACK)] if rows else [pa.array([], t.type) for t in _PACK], schema=_PACK)

    return run


def _shared_entries(table: pa.Table) -> pa.Table:
    """The entries of a range that different sets hold, with the sets."""
    place, entries, sets = table.column("range")[0].as_py(), [], []
    for keys, owners, names in zip(*(table.column(c) for c in ("keys", "owners", "sets"))):
        keys, names = np.frombuffer(keys.as_buffer(), np.uint8), np.frombuffer(names.as_buffer(), np.int64)
        if place < 0:
            entry = keys.view(np.int64)
        else:
            entry = np.ascontiguousarray(keys.reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
        owners = np.frombuffer(owners.as_buffer(), np.uint16 if len(owners.as_buffer()) == 2 * len(entry) else np.uint32)
        entries.append(entry)
        sets.append(names[owners])
    entry, owner = np.concatenate(entries), np.concatenate(sets)
    if place >= 0:
        order = np.lexsort([owner, entry])
        entry, owner = entry[order], owner[order]
        new = np.append(True, (np.diff(entry) != 0) | (np.diff(owner) != 0))
        entry, owner = entry[new], owner[new]
        twice = np.append(False, np.diff(entry) == 0)
        twice[:-1] |= twice[1:]
        entry, owner = entry[twice] | place << 32, owner[twice]
    return pa.table([entry, owner], schema=_SHARED)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bytes of two to four bits for each shingle: whether an odd number of shingles falls on the bit."""
    bits = 1 << max(int(2 * len(shingles) - 1).bit_length(), 6)
    place = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8), bitorder="little")


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` bytes."""
    while len(sketch) > size:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def _sets(width: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, width))
                sizes = [len(s) for s in sets]
                shingles = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.record_batch([batch.column("id").slice(first, len(sets)), shingles], schema=schema)

    return run


def _close_pairs(num: int, den: int):
    """Pairs whose sketches allow them to be similar enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for n, x, y in zip((den - num) * (batch.column("na").to_numpy() + batch.column("nb").to_numpy()), batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint8) for s in (x, y))
                size = min(len(x), len(y))
                keep.append((den + num) * int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum()) <= n)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _close_blocks(num: int, den: int):
    """Documents of a block that may be similar to one of another component, under the smallest id that such pairs reach."""

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        ids, sides, groups = (table.column(c).to_numpy() for c in ("id", "side", "component"))
        known = known.sort_by("id").combine_chunks()
        at = np.searchsorted(known.column("id").to_numpy(), ids)
        sizes, sketches = known.column("n").to_numpy()[at], known.column("sketch").combine_chunks()
        found = [np.zeros((0, 3), np.int64)]
        for rows in _block_rows(table):
            if len(np.unique(groups[rows])) < 2:
                continue
            content = [np.frombuffer(sketches[int(t)].as_buffer(), np.uint8) for t in at[rows]]
            width = min(map(len, content))
            signs = np.unpackbits(np.stack([folded(c, width) for c in content]), axis=1).astype(np.float32) * 2 - 1
            apart = (8 * width - np.rint(signs @ signs.T).astype(np.int64)) // 2
            near = ((den + num) * apart <= (den - num) * (sizes[rows][:, None] + sizes[rows])) & (groups[rows][:, None] != groups[rows])
            if (two := sides[rows].astype(bool)).any():
                near &= two[:, None] != two
            held = near.any(1)
            near, rows = near[held][:, held] | np.eye(np.count_nonzero(held), dtype=bool), rows[held]
            lowest, before = ids[rows], None
            while before is None or (lowest != before).any():
                before, lowest = lowest, np.where(near, lowest, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
            found.append(np.stack([lowest, sizes[rows], ids[rows]], 1))
        return pa.table(dict(zip(("entry", "n", "id"), np.unique(np.concatenate(found), axis=0).T)))

    return run


def _block_rows(table: pa.Table) -> list[np.ndarray]:
    """The rows of each block, or pair of blocks, of an entry."""
    keys = [table.column(c).to_numpy() for c in ("entry", "i", "j")]
    order = np.lexsort(keys)
    return np.split(order, np.flatnonzero(np.any([np.diff(k[order]) != 0 for k in keys], axis=0)) + 1)


def _join_blocks(num: int, den: int):
    """Links between documents of one block, or of two, that join different components."""

    def run(table: pa.Table, texts: pa.Table) -> pa.Table:
        ids, sides, groups = (table.column(c).to_numpy() for c in ("id", "side", "component"))
        texts = texts.sort_by("id")
        lists = texts.column("shingles").combine_chunks()
        begin, flat, text = lists.offsets.to_numpy(), lists.values.to_numpy(), np.searchsorted(texts.column("id").to_numpy(), ids)
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        found = []
        for rows in _block_rows(table):
            if len({root(g) for g in groups[rows].tolist()}) < 2:
                continue
            sets = [flat[begin[t]:begin[t + 1]] for t in text[rows]]
            sizes = np.array([len(x) for x in sets])
            _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(rows)), sizes)
            # a table of documents by shared shingle; its product with itself counts what each two share
            column = np.cumsum(times > 1) - 1
            several = times[place] > 1
            held = np.zeros((len(rows), column[-1] + 1), np.float32)
            held[owner[several], column[place[several]]] = 1
            shared = np.rint(held @ held.T).astype(np.int64)
            near = np.triu(den * shared >= num * (sizes[:, None] + sizes - shared), 1)
            if (two := sides[rows].astype(bool)).any():
                near &= two[:, None] != two
            for x, y in np.argwhere(near).tolist():
                a, b = root(int(groups[rows[x]])), root(int(groups[rows[y]]))
                if a != b:
                    parent[a] = b
                    found.append((ids[rows[x]], ids[rows[y]]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return run


def _compare(members: DataFrame, joined: DataFrame, sets: DataFrame, limit: int, function, schema: str) -> DataFrame:
    """Apply ``function`` to the members (entry, n, id) of each entry that lie in different components.

    They meet in blocks of about ``limit`` shingles, each block with itself and every other of its entry.
    """
    placed = members.join(joined.select(F.col("node").alias("id"), "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    # entries with the same members are gone through once
    spread = (placed.groupBy("entry").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("members"),
                                          F.max("n").alias("largest"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("near"))
              .where("lo < hi").groupBy("who", "members", "largest", "near").agg(F.min("entry").alias("entry")))
    blocks = F.ceil(F.col("members") * F.col("largest") / limit).cast("int")
    open_members = placed.join(spread.select("entry", "near", blocks.alias("blocks")), "entry")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meet = (open_members.withColumn("block", block)
            .select("entry", "near", "blocks", "id", "n", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("entry", "near", "blocks", "id", "n", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    (F.col("block") > F.col("other")).cast("int").alias("side")))
    meet = stage(meet, "shingle-blocks")
    packs = 1 + (meet.agg(F.sum("n")).first()[0] or 0) // (4 * limit)
    # small entries that start from the same document mostly hold the same ones, whose sets then travel once
    together = F.when(F.col("blocks") == 1, F.xxhash64("near", F.pmod("entry", F.lit(4)))).otherwise(F.xxhash64("entry", "i", "j"))
    packed = meet.select("entry", "i", "j", "side", "id", "component", F.pmod(together, F.lit(packs)).alias("pack"))
    needed = packed.select("pack", "id").distinct().join(sets, "id").select("pack", *sets.columns).toDF("pack", *sets.columns)
    return packed.groupBy("pack").cogroup(needed.groupBy("pack")).applyInArrow(function, schema).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of num / den or more.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    for each row of ``docs``: doc_id, n_shingles, and component_id, the smallest
    doc_id that links reach, itself included.  Null or wordless texts are linked
    with nothing.  Repeated rows of one doc_id belong together by definition.
    Rows with a null doc_id come back with a null component and link nothing.
    """
    source = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    features = stage(source.mapInArrow(_features(width), "id long, n long, h1 long, h2 long, sketch binary"), "shingle-features")
    known = features.where("id is not null and n > 0")
    classes = stage(known.groupBy("n", "h1", "h2").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "shingle-classes")

    # entries that more than one class holds; a class is known by its first hash here
    ranges = 1 + (classes.agg(F.sum("n")).first()[0] or 0) // RANGE_SHINGLES
    packs = source.where("id is not null").mapInArrow(_packed_entries(width, num, den, ranges), "range long, keys binary, owners binary, sets binary")
    shared = packs.groupBy("range").applyInArrow(_shared_entries, "entry long, h1 long").distinct()
    members = stage(shared.join(classes, "h1").select("entry", "n", F.col("rep").alias("id")), "shingle-members")

    near = members.select("id").distinct()
    sketches = stage(features.join(near, "id").select("id", "n", "sketch").dropDuplicates(["id"]), "shingle-sketches")

    def whole_sets(ids: DataFrame) -> DataFrame:
        return stage(source.join(ids.distinct(), "id").mapInArrow(_sets(width), "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")

    # first each document against the first of its entry
    first = members.groupBy("entry").agg(F.min("id").alias("a"))
    pairs = members.join(first, "entry").where("id > a").select("a", F.col("id").alias("b")).distinct()
    close = (pairs.join(sketches.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("sketch").alias("x")), "a")
             .join(sketches.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("sketch").alias("y")), "b")
             .mapInArrow(_close_pairs(num, den), "a long, b long"))
    close = stage(close, "shingle-pairs")
    sets = whole_sets(close.select(F.col("a").alias("id")).union(close.select("b")))
    common = F.size(F.array_intersect("x", "y"))
    links = (close.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
             .where(den * common >= num * (F.size("x") + F.size("y") - common)).select("a", "b"))
    links = stage(links, "shingle-links")
    joined = components(links)

    # then documents that share an entry but are not yet connected: by sketches, and what these leave by whole sets
    clusters = _compare(members, joined, sketches, SKETCH_BLOCK_SHINGLES, _close_blocks(num, den), "entry long, n long, id long")
    clusters = stage(clusters, "shingle-clusters")
    rest = whole_sets(clusters.select("id"))
    more = _compare(clusters, joined, rest, BLOCK_SHINGLES, _join_blocks(num, den), "a long, b long")
    more = stage(more, "shingle-more")
    final = components(links.union(more))
    discard(members, sketches, close, sets, links, clusters, rest, more)

    by_class = classes.join(final.select(F.col("node").alias("rep"), "component"), "rep", "left")
    by_class = by_class.select("n", "h1", "h2", F.coalesce("component", "rep").alias("component"))
    return (features.join(by_class, ["n", "h1", "h2"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def keep_first(docs: DataFrame, width: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest doc_id of each component stays.

    Of repeated rows of that doc_id one stays.  Rows with a null doc_id can't be told apart and all stay.
    """
    first = near_duplicates(docs, width, num, den).where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    packed = docs.select(F.col("doc_id").cast("long").alias("first"), F.struct("*").alias("row"))
    kept = packed.join(first, "first").withColumn("nth", F.row_number().over(Window.partitionBy("first").orderBy(F.xxhash64("row")))).where("nth = 1")
    return kept.select("row.*").union(packed.where("first is null").select("row.*"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, num=9, den=10)
