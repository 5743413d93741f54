"""Canonical payloads ignore key order, white space, escape style and volatile fields."""

import json
import random

from fixturelake import session
from fixturelake.functions import json as json_text
from fixturelake.operators import merge

WORDS = ["a", "b", "zeta", "Äpfel", "naïve", "x y", "id", "score", "ünï", "—dash"]


def value(rng, depth):
    kind = rng.randrange(7 if depth < 3 else 4)
    if kind == 0:
        return rng.randrange(-5, 500)
    if kind == 1:
        return rng.choice(WORDS)
    if kind == 2:
        return None
    if kind == 3:
        return rng.choice([True, False])
    if kind in (4, 5):
        return {rng.choice(WORDS) + str(i): value(rng, depth + 1) for i in range(rng.randrange(4))}
    return [value(rng, depth + 1) for _ in range(rng.randrange(3))]


def shuffled(obj, rng):
    if isinstance(obj, dict):
        items = list(obj.items())
        rng.shuffle(items)
        return {k: shuffled(v, rng) for k, v in items}
    if isinstance(obj, list):
        return [shuffled(v, rng) for v in obj]
    return obj


def test_canonical_laws_on_random_documents(spark):
    session.prepare(spark)
    rng = random.Random(7)
    pairs = []
    for _ in range(200):
        doc = {f"k{i}": value(rng, 0) for i in range(rng.randrange(1, 6))}
        doc["season"] = {"id": rng.randrange(100), "currentMatchday": rng.randrange(40)}
        doc["lastUpdated"] = "2026-11-01T00:00:00Z"
        other = shuffled(doc, rng)
        other["lastUpdated"] = "2026-11-02T00:00:00Z"
        other["season"]["currentMatchday"] = rng.randrange(40)
        a = json.dumps(doc, ensure_ascii=True, sort_keys=True)
        b = json.dumps(other, ensure_ascii=False, indent=rng.choice([None, 2]))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a string, b string")
    out = df.select(merge.canonical_payload(df.a, "match").alias("ca"),
                    merge.canonical_payload(df.b, "match").alias("cb")).collect()
    assert all(r.ca == r.cb for r in out)
    assert all(r.ca is not None and "lastUpdated" not in r.ca and "currentMatchday" not in r.ca for r in out)
    # Parsing the canonical text gives back the document without its volatile fields.
    for (a, _), r in zip(pairs, out):
        doc = json.loads(a)
        del doc["lastUpdated"]
        del doc["season"]["currentMatchday"]
        assert json.loads(r.ca) == doc


def test_canonical_text_keeps_numbers_as_written_and_sorts_by_code_point(spark):
    session.prepare(spark)
    cases = {
        '{"b": 1.50, "a": [1e3, -0, 0.0, 1E+2, -7, 12345678901234567890]}': '{"a":[1e3,-0,0.0,1E+2,-7,12345678901234567890],"b":1.50}',
        '{"\\ud83d\\ude00": 1, "￮": 2.0, "a": "\\ud83d\\ude00"}': '{"a":"😀","￮":2.0,"😀":1}',
        '{"t": "x, 1.50, \\"2.0\\", \\\\", "n": 2.50}': '{"n":2.50,"t":"x, 1.50, \\"2.0\\", \\\\"}',
        "1.50": "1.50",
        '{"a": 1.0, "a": 2.0}': '{"a":2.0}',
        '{"a": 01.5}': None, '{"a": 1.}': None, "{1.5 : 2}": None, '{"a": 1.5 2.5}': None, '{"a": -}': None,
    }
    df = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, text string")
    got = df.select("i", merge.canonical_payload(df.text, "standing").alias("c"), json_text.canonical(json_text.parse_document("text")).alias("d")).orderBy("i").collect()
    assert [r.c for r in got] == list(cases.values())
    assert [r.d for r in got] == list(cases.values())


def test_long_bodies_and_odd_whole_numbers(spark):
    session.prepare(spark)
    body = '{"id": 12.0, "big": 1e3, "text": "12.0", "long": 1234567890123456789, "n": [' + ", ".join(["1.50, \"a\\\\b\", 3"] * 200_000) + "]}"
    v = json_text.parse_document("body")
    row = spark.createDataFrame([(body,)], "body string").select(
        *[json_text.whole_number(v, f"$.{k}", "bigint").alias(k) for k in ("id", "big", "text", "long")], json_text.canonical(v).alias("c")).first()
    assert (row.id, row.big, row.text, row.long) == (12, 1000, None, 1234567890123456789)
    assert row.c.count("1.50") == 200_000
