"""Ranked search, token alignment and token counts against plain versions, on made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from llm import token_counts
from llm.bpe import byte_symbols, model_text
from llm.lexical_search import best_documents
from llm.token_alignment import PIECE_FILE, align, link_counts

DOCS = "doc_id long, text string, row string, id int"


def odd_texts():
    """Invented texts: random characters, special tokens as text, rare white space, one long text, and repeated rows."""
    rng = random.Random(4)
    pool = "abcthe in ABC'strev019  \t\n\x1c\x85\xa0éÉıßñ½́Σς!<|>你　ǅﬁ▁\x00"
    return [None, "", " ", "a ", "\n  x", "a▁b", "x<|endoftext|>y <|startoftext|>", "it's 'LL 'Sfoo", "</s> <0x41>", "the cat sat " * 30_000, "the cat", "the cat",
            *("".join(rng.choices(pool, k=rng.randint(1, 50))) for _ in range(300))]


def test_token_counts_equal_the_library(spark):
    model, texts = model_text(name=token_counts.MODEL_FILE), odd_texts()
    reference = Tokenizer.from_str(model)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCS)
    got = {r["row"].doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: len(reference.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.where("false"), model).count() == 0


def test_strings_proven_whole_are_one_token():
    model = model_text(name=token_counts.MODEL_FILE)
    reference = Tokenizer.from_str(model)
    whole = token_counts.whole_tokens(model)
    assert len(whole) > 30_000 and all(len(reference.encode(w, add_special_tokens=False)) == 1 for w in whole[::50])


def plain_alignment(text, a, b):
    """(ids, ids, ends of groups, linked places) of one text, found by comparing every token with every other near it."""
    symbols = byte_symbols()
    full = f" {text}".encode()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_a) != full or b"".join(bytes_b) != full:
        return [], [], [], []
    owner_a, owner_b = ([i for i, t in enumerate(tokens) for _ in t] for tokens in (bytes_a, bytes_b))
    links = sorted(set(zip(owner_a, owner_b)))
    ends = [i + 1 for i in range(len(full)) if i + 1 == len(full) or owner_a[i] != owner_a[i + 1] and owner_b[i] != owner_b[i + 1]]
    groups, start = [], 0
    for end in ends:
        groups.append(tuple([ids[i] for i in sorted(set(owner[start:end]))] for ids, owner in ((ids_a, owner_a), (ids_b, owner_b))))
        start = end
    return ids_a, ids_b, groups, links


def test_alignment_equals_a_plain_one(spark):
    model = model_text()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        pieces = f.read()
    a, b = Tokenizer.from_str(model), SentencePieceProcessor(model_proto=pieces)
    a.encode_special_tokens = True
    texts = odd_texts()
    want = [plain_alignment(t or "", a, b) for t in texts]
    held = Counter(pair for x, y, _, links in want for pair in {(x[i], y[j]) for i, j in links})
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r["row"].doc_id: tuple(r)[1:] for r in link_counts(docs, model, pieces).collect()}
    for i, (x, y, groups, links) in enumerate(want):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        counts = [(held[x[p], y[q]], most[x[p]]) for p, q in links]
        digest = hashlib.sha256(written.encode()).hexdigest() if x else ""
        assert got[i] == (len(x), len(y), len(groups), len(links), digest, sum(n == m for n, m in counts), sum(n for n, _ in counts)), texts[i]
    for r in align(docs, model, pieces).collect():
        x, y, groups, _ = want[r["row"].doc_id]
        assert (r.ids_a, r.ids_b) == (x, y)
        assert r.groups_a == [g for g, (side, _) in enumerate(groups) for _ in side] and r.groups_b == [g for g, (_, side) in enumerate(groups) for _ in side]
    assert link_counts(docs.where("false"), model, pieces).count() == align(docs.where("false"), model, pieces).count() == 0


@pytest.mark.parametrize("k", [3, 10])
def test_best_documents_equal_brute_force(spark, k):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 3))) for _ in range(150)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200]))).title()) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(40)] + [(5000, None), (5001, "?!"), (5002, ""), (None, "a b"), docs[0], docs[0]]
    items = [(i, "-".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)] + [(90, None), (91, "!"), (92, "nowhere"), (None, "a"), (3, "~")]

    def found(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(found(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    want = set()
    for item in {i for i, _ in items}:
        query = set(found(min((t for i, t in items if i == item and t is not None), default=None)))
        scores = []
        for i, c, n in held:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in query if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in best_documents(table, queries, k).collect()} == want
    assert best_documents(table.where("false"), queries, k).count() == best_documents(table, queries.where("false"), k).count() == 0
