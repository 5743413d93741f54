"""Near copies, repeated passages and close vectors against brute force, on made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from llm.repeated_passages import remove_repeats
from llm.shingle_join import index_entries, keep_first, near_duplicates
from llm.top_scores import top_vectors
from llm.vector_links import near_vectors

DOCS = "doc_id long, text string, id string, row int"


def texts():
    """Invented words: near copies of a few texts, exact copies, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    out = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 14, 40, 90, 200]))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out + [None, "", " \n\t ", "one", "ONE", "one two", "é ü", "same " * 900, out[0], out[0]]


def lowest(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("width, num, den", [(3, 9, 10), (5, 4, 5)])
def test_components_equal_brute_force(spark, width, num, den):
    rows = texts()
    sets = []
    for t in rows:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    want = lowest(len(rows), lambda a, b: sets[a] and sets[b] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(rows)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, num, den).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, want))}
    kept = keep_first(docs, width, num, den)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(want) if i == g}


@pytest.mark.parametrize("num, den", [(9, 10), (4, 5)])
def test_sets_of_any_size_have_few_index_entries(num, den):
    rng = np.random.default_rng(11)
    sizes = [int(1000 * 1.04 ** k) for k in range(40)]
    sets = [np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64)) for n in sizes]
    entries = [len(index_entries(s, num, den)) for s in sets]
    assert sum(entries) < sum(sizes)


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", "", 1), (None, "a b c", "", 2), (3, "a b c", "", 3), (3, "a b c", "", 3)], DOCS)
    assert sorted(r.row for r in keep_first(docs).collect()) == [1, 2, 3]
    empty = docs.where("false")
    assert keep_first(empty).count() == near_duplicates(empty).count() == remove_repeats(empty, 20).count() == 0


@pytest.mark.parametrize("crowd", [256, 2])
def test_removed_bytes_equal_brute_force(spark, crowd):
    width = 60
    rows = [*texts(), "a" * 59, "b" * 61, "é" * 200]
    data = [(t or "").encode() for t in rows]
    starts = {}
    for t in data:
        for i in range(len(t) - width + 1):
            starts[t[i:i + width]] = starts.get(t[i:i + width], 0) + 1
    want = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if starts[t[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((len(t), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(rows)], DOCS)
    got = {r["row"].doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs, width, crowd).collect()}
    assert got == dict(enumerate(want))


def vectors():
    """Random directions with close copies, equal rows, and rows that can't be compared."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [*base, *(base[:20] + rng.normal(size=(20, 16)) * 0.2), *(2 * base[:5]), base[0], base[0]]
    bad = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [1.0] * 15]
    return [None if v is None else [None if x is None else float(x) for x in v] for v in [*rows, *bad]], len(rows)


def test_vector_links_equal_brute_force(spark):
    rows, good = vectors()
    labels = [None if i == 7 else i % 20 % 3 for i in range(len(rows))]
    unit = np.array(rows[:good]) / np.linalg.norm(rows[:good], axis=1)[:, None]

    def linked(a, b):
        return a < good and b < good and labels[a] is not None and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93

    table = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(zip(rows, labels))], "vec_id long, embedding array<double>, label int, number string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    group = lowest(len(rows), linked)
    assert got == {i: (sum(linked(i, j) for j in range(len(rows)) if i != j), g, i == g) for i, g in enumerate(group)}
    assert near_vectors(table.where("false")).count() == 0


def test_best_vectors_equal_brute_force(spark):
    rows, good = vectors()
    codes = np.floor(np.array(rows[:good]) * 256).astype(int)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    # a vector of zeros is a candidate like any other
    zero = {good + 2: np.zeros(16, int)}
    known = dict(enumerate(codes)) | zero
    want = set()
    for q in (i for i in known if i % 7 == 0):
        best = sorted((-int(known[q] @ c), i) for i, c in known.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, start=1)}
    assert {tuple(r) for r in top_vectors(table, every=7).collect()} == want
    assert top_vectors(table.where("false")).count() == 0
