"""Classifiers, mixing, encoding and archives on made-up rows."""

import hashlib
import io
import os
import random
import zipfile

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm import bpe, language, mixing, quality, toxicity, web_archive
from llm.common import held_out

WORDS = {"aa": ["the", "with", "other", "thing"], "bb": ["und", "nicht", "schon", "über"]}


def sample(spark, n=80):
    """Invented texts of two languages; every fourth holds an invented insult, every fifth is shouted junk."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        text = " ".join(rng.choices(WORDS[lang], k=30))
        text += " you blorkhead" if i % 4 == 0 else ""
        rows.append((i, f"## {text.upper()} $$" if i % 5 == 0 else text, lang, int(i % 5 > 0), int(i % 4 == 0), "x"))
    rows += [(1000, None, None, None, None, None), (1001, "", None, None, None, None), (1002, "12 !?", None, None, None, None), (None, "the thing with", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int, row string")


def test_languages(spark):
    docs = sample(spark)
    got = {r["row"].doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 3 else "bb") and got[i].score > 0.9 for i in range(80))
    assert [got[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "aa"]
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.where("lang is null"))).collect()} == {"und"}


def test_toxicity_sees_through_spelling(spark):
    docs = sample(spark, 300)
    lexicon = toxicity.learn(docs, docs)
    lexicon.exceptions.append(toxicity.fold("blorkhead shark"))
    tricks = ["the BLORKHEAD thing", "the bl0rkhe4d thing", "the blоrkheаd thing", "the b​lórkhead thing", "the blorkhead shark thing", "the thing", None, ""]
    found = toxicity.score(spark.createDataFrame([(i, t) for i, t in enumerate(tricks)], "doc_id long, text string"), lexicon).collect()
    assert [r.score >= 0.5 for r in sorted(found, key=lambda r: r["row"].doc_id)] == [True] * 4 + [False] * 4


def test_quality(spark):
    docs = sample(spark, 200)
    scores = {r["row"].doc_id: r.score for r in quality.score(docs, quality.learn(docs, docs)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 > 0) for i in range(200)) and 0 <= scores[1000] == scores[1001] <= 1


def test_mixture_meets_targets_and_drops_nothing(spark):
    docs = sample(spark, 300).where("doc_id < 300")
    mixed = mixing.mix(docs, mixing.known_languages(docs), {"aa": 1.0, "bb": 1.0}).collect()
    tokens = {d: sum(len(r["row"].text.split()) * r.rate for r in mixed if r["row"].lang == d) for d in WORDS}
    assert len(mixed) == 300 and min(r.copies for r in mixed) >= 1
    assert abs(tokens["aa"] / tokens["bb"] - 1) < 0.05
    alone = mixing.mix(docs, mixing.known_languages(docs.where("false"))).collect()
    assert {(r.domain, r.copies) for r in alone} == {(None, 1)}


def test_encoding_equals_the_library(spark):
    model = bpe.model_text()
    texts = ["", "  a  b ", "it's I'LL 'd\r\n\n x", "x<|endoftext|> y", "你好　 世界   é", "!\x1cb \x1c ", "word " * 5000, None]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MODEL_FILE))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.encode(docs, model)
    for r in encoded.collect():
        assert r.ids == reference.encode(texts[r["row"].doc_id] or "", add_special_tokens=False).ids
    assert {r["row"]["row"].doc_id: r.text for r in bpe.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    ids = np.array(reference.encode(texts[2], add_special_tokens=False).ids, "<u4")
    assert bpe.digests(docs, model).where("row.doc_id = 2").first().ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>made up</p>" * 20
    rows = [(5, "http://a", page), (3, "http://b c\r\nX: 1", page), (9, None, page), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, "u", "é" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), 1: ("response", None), 2: ("response", None), 4: ("response", None), None: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert bytes(got[3].payload) == page.encode()


def test_zip_directory_with_64_bit_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("a", b"x" * 50)
        z.writestr("b/c", b"some bytes of text")
        z.comment = b"a comment"
    members = web_archive.zip_members(file, len(file.getvalue()))
    member = members["b/c"]
    assert file.getvalue()[member.start:member.start + member.size] == b"some bytes of text" and len(members) == 2


def test_held_back_labels_change_no_score(spark):
    docs = sample(spark, 300)
    flipped = docs.select("doc_id", *[F.when(held_out(), 1).otherwise(F.col(c)).alias(c) for c in ("quality", "toxic")])
    assert flipped.exceptAll(docs.select("doc_id", "quality", "toxic")).count() > 0
    for operator in (quality, toxicity):
        a, b = ({r["row"].doc_id: r.score for r in operator.score(docs, operator.learn(docs, labels)).collect()} for labels in (docs, flipped))
        assert a == b


def test_a_text_is_scored_alone(spark):
    trees = language.learn(sample(spark))
    texts = ["x", " the thing", "x.", " the thing", "", " the thing"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bits = trees.code_lengths(data, np.cumsum([0, *map(len, texts)]))
    assert (bits[1] == bits[3]).all() and (bits[1] == bits[5]).all()


def test_scripts_without_spaces_have_many_words(spark):
    # made-up strings of ideographs against spaced words, equally many of both
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("天地人山水火木金土日", k=30)) if i % 2 else " ".join(rng.choices(WORDS["aa"], k=30)), "zh" if i % 2 else "aa") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix(docs, mixing.known_languages(docs), {"aa": 1.0, "zh": 1.0}).collect()
    assert all(r.domain == r["row"].lang and r.copies == 1 for r in mixed)
