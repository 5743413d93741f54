"""Which tokens of two tokenizers cover the same bytes, by merging their ends in lockstep.

Both tokenizers cut the same bytes, so a text's alignment is a merge of two
sorted lists of token ends.  The merges of all texts of a block advance together:
one NumPy array holds every text's position in both lists, and each step links
the two tokens it points at, moves past whichever ends first and notes a cut
where both do.  Texts that are through leave the array.  A long text takes several
places in it, starting where both tokenizers are known to begin a token.

How many texts link a pair of ids is counted over the whole corpus.  Each block
keeps one list of its distinct pairs, which texts refer to by place.  So what is
shuffled grows with the distinct pairs of blocks rather than with all links.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fixturelake.sources.tables import read_table

from llm.bpe import WordTable, model_text
from llm.common import stage, text_blocks

PIECE_FILE = "piece_bpe_32k.model"
# Distinct words that a task keeps with their pieces.
TABLE_WORDS = 600_000
# Bytes after which a text may take another place in the lockstep.
LANE_BYTES = 1 << 10
_SPACED = re.compile(" +[^ ]*")


class PieceTable:
    """Ids by word for a tokenizer whose pieces hold a space only at their start."""

    def __init__(self, model: bytes) -> None:
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        size = self.tokenizer.get_piece_size()
        pieces = [self.tokenizer.id_to_piece(i) for i in range(size)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that reach from one word into the next")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.ids: dict[str, bytes] = {" ": np.array([self.tokenizer.piece_to_id("▁")], "<u4").tobytes()}
        self._space = dict(self.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, which starts with the space that the tokenizer would add."""
        if len(self.ids) > TABLE_WORDS:
            self.ids = dict(self._space)
        words = [_SPACED.findall(t) for t in texts]
        new = list({w for text in words for w in text if w not in self.ids})
        self.ids.update((word, array("I", ids).tobytes()) for word, ids in zip(new, self.tokenizer.encode([w[1:] for w in new], num_threads=1)))
        return [b"".join(map(self.ids.__getitem__, text)) for text in words]


class Aligner:
    """Alignments of blocks of texts under two tokenizers."""

    def __init__(self, a: str, b: bytes) -> None:
        self.a, self.b = WordTable(a), PieceTable(b)
        self.a.tokenizer.encode_special_tokens = True
        self.length_a, self.length_b = (np.array(list(map(len, t)), np.int64) for t in (self.a.pieces, self.b.bytes))
        # each id in decimal, followed by what comes after it in the middle and at the end of a group, and zeros
        written = np.array([b"%d%c" % (i, end) for n, ends in ((len(self.a.pieces), b",|"), (len(self.b.bytes), b",;")) for i in range(n) for end in ends])
        self.words = written.view(np.uint8).reshape(len(written), -1)

    def __call__(self, texts: list[str]) -> Alignment:
        return Alignment(self, texts)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, stop_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge many pairs of stretches of two lists of token ends at once.

    A merge starts at places ``at_a`` and ``at_b`` and is through when the first
    reaches ``stop_a``, where both lists end alike.  Returns the places in both
    lists of each link, and of the tokens before each cut in order.
    """
    state = np.stack([at_a, at_b, stop_a])
    state = state[:, state[0] < state[2]]
    links, cuts = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    while state.shape[1]:
        places = state[:2].copy()
        links.append(places)
        a, b = ends_a[places[0]], ends_b[places[1]]
        cuts.append(places[:, a == b])
        state[0] += a <= b
        state[1] += b <= a
        open_ = state[0] < state[2]
        if not open_.all():
            state = state[:, open_]
    return np.concatenate(links, axis=1), np.sort(np.concatenate(cuts, axis=1), axis=1)


class Alignment:
    """Tokens, links and groups of a block of texts, all as flat arrays.

    ``begin_a`` and ``begin_b`` give the first token of each text, and
    ``group_a`` and ``group_b`` the group of each token.  ``last_a`` and
    ``last_b`` are 1 for the last token of a group, and ``cuts`` holds their places.
    """

    def __init__(self, by: Aligner, texts: list[str]) -> None:
        self.by = by
        # pieces write a space as this mark, so a text that holds the mark itself isn't given back
        spaced = [f" {t}" if t and "▁" not in t else "" for t in texts]
        a, b = by.a.encode(spaced), by.b.encode(spaced)
        self.ids_a, self.ids_b = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (a, b))
        self.begin_a, self.begin_b = (np.cumsum([0, *(len(i) // 4 for i in x)]) for x in (a, b))
        ends_a, ends_b = np.cumsum(by.length_a[self.ids_a]), np.cumsum(by.length_b[self.ids_b])
        data = np.frombuffer("".join(spaced).encode(), np.uint8)
        sizes = np.concatenate([[0], ends_a])[self.begin_a]

        # a space after a printable ASCII character starts a token in both
        edges = 1 + np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127))
        chosen = np.searchsorted(edges, np.arange(0, len(data), LANE_BYTES))
        lanes = np.unique(np.concatenate([sizes[:-1], edges[chosen[chosen < len(edges)]]]))
        at_a, at_b = np.searchsorted(ends_a, lanes, "right"), np.searchsorted(ends_b, lanes, "right")
        (self.link_a, self.link_b), self.cuts = lockstep(ends_a, ends_b, at_a, at_b, np.append(at_a[1:], len(ends_a)))
        self.last_a, self.last_b = np.zeros(len(ends_a), np.int64), np.zeros(len(ends_b), np.int64)
        self.last_a[self.cuts[0]] = self.last_b[self.cuts[1]] = 1
        self.group_a, self.group_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        self.groups = np.diff(np.searchsorted(self.cuts[0], self.begin_a))

    def texts_of(self, token_a: np.ndarray) -> np.ndarray:
        """The text in which each token of the first tokenizer lies."""
        return np.searchsorted(self.begin_a, token_a, "right") - 1

    def written(self) -> list[bytes]:
        """The groups of each text, as in ``1,2|3;4|5,6``."""
        out = np.zeros(len(self.ids_a) + len(self.ids_b), np.int64)
        first_b = np.append(0, self.cuts[1] + 1)
        out[np.arange(len(self.ids_a)) + first_b[self.group_a]] = 2 * self.ids_a + self.last_a
        out[np.arange(len(self.ids_b)) + self.cuts[0][self.group_b] + 1] = 2 * (len(self.by.length_a) + self.ids_b) + self.last_b
        characters = self.by.words[out]
        begin = np.concatenate([[0], np.cumsum(np.count_nonzero(characters, axis=1))])[self.begin_a + self.begin_b]
        text = characters[characters > 0].tobytes()
        return [text[i:max(j - 1, i)] for i, j in zip(begin[:-1].tolist(), begin[1:].tolist())]

    def pairs(self) -> tuple[np.ndarray, ...]:
        """The distinct id pairs of the block and in how many texts each is linked; then for all
        texts one after another the places of their pairs in that list, how often each is linked, and the texts' starts."""
        n_b, text = len(self.by.length_b), self.texts_of(self.link_a)
        key = self.ids_a[self.link_a] * n_b + self.ids_b[self.link_b]
        width = len(self.by.length_a) * n_b
        held, times = np.unique(text * width + key, return_counts=True)
        pairs, place, texts = np.unique(held % width, return_inverse=True, return_counts=True)
        return pairs, texts, place, times, np.searchsorted(held, np.arange(len(self.begin_a)) * width)


@lru_cache(1)
def _aligner(a: str, b: bytes) -> Aligner:
    """One aligner for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(a, b)


def _lists(flat: np.ndarray, begin: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(flat).cast(kind))


def _blocks(batches, a: str, b: bytes):
    aligner = _aligner(a, b)
    for batch in batches:
        for first, _, offsets in text_blocks(batch.column("text")):
            rows = batch.slice(first, len(offsets) - 1)
            yield rows.column("row"), aligner([t or "" for t in rows.column("text").to_pylist()])


def _align_texts(a: str, b: bytes):
    def run(batches):
        for rows, found in _blocks(batches, a, b):
            # groups are numbered from 0 in each text
            before = np.cumsum(found.groups) - found.groups
            group_a, group_b = (g - np.repeat(before, np.diff(begin)) for g, begin in ((found.group_a, found.begin_a), (found.group_b, found.begin_b)))
            yield pa.record_batch([rows, *(_lists(flat, begin, pa.int32()) for flat, begin in (
                (found.ids_a, found.begin_a), (found.ids_b, found.begin_b), (group_a, found.begin_a), (group_b, found.begin_b)))],
                names=["row", "ids_a", "ids_b", "groups_a", "groups_b"])

    return run


_SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, places array<int>, times array<int>, pairs array<struct<pair:long,texts:int>>"


def _summarise_texts(a: str, b: bytes):
    def run(batches):
        for number, (rows, found) in enumerate(_blocks(batches, a, b)):
            pairs, texts, place, times, begin = found.pairs()
            links = np.bincount(found.texts_of(found.link_a), minlength=len(rows))
            digest = [hashlib.sha256(t).hexdigest() if t else "" for t in found.written()]
            # the list of pairs travels with the first text
            held = pa.StructArray.from_arrays([pa.array(pairs), pa.array(texts.astype(np.int32))], ["pair", "texts"])
            listed = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * len(rows), pa.int32()), held)
            block = (TaskContext.get().partitionId() << 32) + number
            yield pa.record_batch([rows, pa.array(np.diff(found.begin_a)), pa.array(np.diff(found.begin_b)), pa.array(found.groups), pa.array(links),
                                   pa.array(digest, pa.string()), pa.array(np.full(len(rows), block)), _lists(place, begin, pa.int32()), _lists(times, begin, pa.int32()), listed],
                                  names=["row", *(c.split()[0] for c in _SUMMARY.split(", "))])

    return run


def _sum_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """The texts of a block with sums over their links of what is known of each pair."""
    order = np.argsort(pairs.column("place").to_numpy())
    count, best = (pairs.column(c).to_numpy()[order].astype(np.int64) for c in ("count", "best"))
    sums = np.zeros((len(texts), 2), np.int64)
    for i, (places, times) in enumerate(zip(texts.column("places"), texts.column("times"))):
        places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        sums[i] = times @ best[places], times @ count[places]
    kept = texts.select(["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))


def _packed(docs: DataFrame) -> tuple[DataFrame, str]:
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows, rows.schema["row"].dataType.simpleString()


def align(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with its tokens under both tokenizers and their groups.

    ``a`` is the JSON of a byte-level tokenizer, ``b`` a piece model that puts a
    space before the text; the first sees that space too.  A group is the shortest
    run of tokens after which both have covered the same bytes: ``groups_a[i]`` is
    the group, from 0, of token ``ids_a[i]``.  Special tokens are plain text.  Null
    and empty texts, and those that the tokens don't give back byte for byte, have none.
    """
    rows, kind = _packed(docs)
    return rows.mapInArrow(_align_texts(a, b), f"row {kind}, ids_a array<int>, ids_b array<int>, groups_a array<int>, groups_b array<int>")


def link_counts(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with figures of its links, weighed by the whole corpus.

    A link is a pair of tokens, one of each tokenizer, that share a byte.  Its
    count is the number of rows of ``docs`` in which the same two ids are linked;
    a repeated row counts again.  Returns n_a and n_b (tokens), n_groups, n_links,
    groups_sha256 (digest of the written groups, empty without tokens), n_best
    (links to the partner that the first id has most often, ties included) and
    count_sum (over all links).  Texts without tokens have zeros; see ``align``.
    """
    rows, kind = _packed(docs)
    texts = stage(rows.mapInArrow(_summarise_texts(a, b), f"row {kind}, {_SUMMARY}"), "aligned-texts")
    listed = texts.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("place", "p")).select("block", "place", "p.*")
    counts = listed.groupBy("pair").agg(F.sum("texts").alias("count"))
    n_b = SentencePieceProcessor(model_proto=b).get_piece_size()
    counts = stage(counts.withColumn("id_a", F.floor(F.col("pair") / n_b)), "pair-counts")
    most = counts.groupBy("id_a").agg(F.max("count").alias("most"))
    known = counts.join(most, "id_a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    pairs = listed.select("block", "place", "pair").join(known, "pair").select("block", "place", "count", "best")

    linked = texts.drop("pairs").withColumnRenamed("block", "own")
    schema = f"row {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return linked.groupBy("own").cogroup(pairs.groupBy("block")).applyInArrow(_sum_links, schema)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        pieces = f.read()
    counted = link_counts(read_table(spark, folder, "documents").select("doc_id", "text"), model_text(), pieces)
    return counted.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
