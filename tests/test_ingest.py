"""Validation rules and the canonical comparison form of payloads."""

import json

import pytest

from fixturelake import session
from fixturelake.operators import ingest, merge
from fixturelake.sources.landing import landed_responses, read_competitions, read_responses

RESP = "response_id bigint, path string, landed_at timestamp_ntz, body string"


def responses(spark, bodies):
    import datetime as dt
    t = dt.datetime(2026, 11, 21, 3)
    rows = [(i, f"landing/2026-11-21/b1/{name}", t, body) for i, (name, body) in enumerate(bodies, start=1)]
    return landed_responses(spark.createDataFrame(rows, RESP))


@pytest.fixture(autouse=True)
def prepared(spark):
    session.prepare(spark)


def problems(spark, endpoint, bodies):
    df = ingest.validate(responses(spark, bodies), endpoint)
    return {r.path.rsplit("/", 1)[1]: r.problem for r in df.collect()}


def test_matches_rules(spark):
    # Made-up bodies, each breaking one rule.
    got = problems(spark, "matches", [
        ("A_matches.json", json.dumps({"resultSet": {"count": 1}, "matches": [{"id": 1}]})),
        ("B_matches.json", ""),
        ("C_matches.json", '{"matches": [{"id": 1}'),
        ("D_matches.json", json.dumps({"matches": "none"})),
        ("E_matches.json", json.dumps({"matches": None})),
        ("F_matches.json", json.dumps({"matches": []})),
        ("G_matches.json", json.dumps({"resultSet": {"count": 3}, "matches": [{"id": 1}]})),
        ("H_matches.json", json.dumps({"matches": [{"id": 1}, {"name": "x"}]})),
        ("I_matches.json", json.dumps({"matches": [{"id": None}]})),
        ("J_matches.json", '{"resultSet":{},"resultSet":{"count":1},"matches":[{"id":1}]}'),
        ("K_matches.json", json.dumps({"errorCode": 429, "message": "too many requests"})),
    ])
    assert got == {"A_matches.json": None, "B_matches.json": "unreadable", "C_matches.json": "unreadable",
                   "D_matches.json": "not_a_list", "E_matches.json": "not_a_list", "F_matches.json": "empty",
                   "G_matches.json": "count_mismatch", "H_matches.json": "missing_id", "I_matches.json": None,
                   "J_matches.json": None, "K_matches.json": "not_a_list"}


def test_teams_and_standings_rules(spark):
    assert problems(spark, "teams", [
        ("A_teams.json", json.dumps({"count": 2, "teams": [{"id": 1}]})),
        ("B_teams.json", json.dumps({"count": 1, "teams": [{"id": 1}]})),
    ]) == {"A_teams.json": "count_mismatch", "B_teams.json": None}
    assert problems(spark, "standings", [
        ("A_standings.json", json.dumps({"season": {"id": 5}, "standings": []})),
        ("B_standings.json", json.dumps({"standings": []})),
        ("C_standings.json", json.dumps({"season": {"id": 0}, "standings": []})),
        ("D_standings.json", json.dumps({"season": {"id": 5}, "standings": "x"})),
    ]) == {"A_standings.json": None, "B_standings.json": "no_season_id", "C_standings.json": "no_season_id",
           "D_standings.json": "not_a_list"}


@pytest.mark.parametrize("after", [" x", "}", ",{}", "]", '{"matches":[]}'])
def test_text_after_the_document_is_unreadable(spark, after):
    # Made-up body followed by text that doesn't belong to it.
    body = '{"matches":[{"id":1}]}'
    got = problems(spark, "matches", [("A_matches.json", body + after), ("B_matches.json", f" {body}\n")])
    assert got == {"A_matches.json": "unreadable", "B_matches.json": None}


def test_counts_are_compared_as_numbers(spark):
    # Made-up counts for a list of one team.
    counts = {"A": "1", "B": "1.0", "C": "null", "D": '"1"', "E": '"abc"', "F": "1.9", "G": "true", "H": "[1]"}
    got = problems(spark, "teams", [(f"{k}_teams.json", f'{{"count":{c},"teams":[{{"id":4}}]}}') for k, c in counts.items()])
    assert got == {f"{k}_teams.json": None if k in "ABC" else "count_mismatch" for k in counts}


def test_only_a_missing_null_or_zero_season_id_is_refused(spark):
    # Made-up season ids.
    ids = {"A": "0.5", "B": '"x1"', "C": "77", "D": "0", "E": "0.0", "F": "null"}
    got = problems(spark, "standings", [(f"{k}_standings.json", f'{{"season":{{"id":{i}}},"standings":[]}}') for k, i in ids.items()])
    assert got == {f"{k}_standings.json": None if k in "ABC" else "no_season_id" for k in ids}


def test_file_names(spark):
    df = responses(spark, [("AB1_matches_2024.json", "{}"), ("AB1_teams.json", "{}"), ("notes.txt", "{}"),
                           ("AB1_players.json", "{}")])
    got = {(r.competition_code, r.endpoint, r.season_year, str(r.drop_date)) for r in df.collect()}
    assert got == {("AB1", "matches", 2024, "2026-11-21"), ("AB1", "teams", None, "2026-11-21")}


def canon(spark, entity, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return [r[0] for r in df.select(merge.canonical_payload(df.payload, entity)).collect()]


def test_canonical_form_laws(spark):
    a = '{"b": 1, "a": {"y": 2, "x": "caf\\u00e9"}, "lastUpdated": "1", "season": {"currentMatchday": 3, "id": 9}}'
    b = '{"season":{"id":9,"currentMatchday":4},"lastUpdated":"2","a":{"x":"café","y":2},"b":1}'
    ca, cb = canon(spark, "match", [a, b])
    assert ca == cb == '{"a":{"x":"café","y":2},"b":1,"season":{"id":9}}'
    # Teams keep season.currentMatchday; an unknown field that changes is a change.
    ta, tb = canon(spark, "team", [a, b])
    assert ta != tb
    c1, c2 = canon(spark, "match", ['{"id":1,"odds":{"x":1}}', '{"id":1,"odds":{"x":2}}'])
    assert c1 != c2
    assert canon(spark, "match", ['{"id":1,"season":null,"group":null}']) == ['{"group":null,"id":1,"season":null}']


def test_skipped_standings_lines_are_counted(spark):
    # Made-up tables: a line without a team, one with a null team id, and a table without a type.
    body = json.dumps({"season": {"id": 31, "currentMatchday": 7}, "standings": [
        {"type": "HOME", "stage": "GROUP", "table": [{"points": 2}, {"team": {"id": 8}}, {"team": {"id": None}}]},
        {"stage": "GROUP", "table": [{"team": {"id": 9}}, {"team": {"id": 10}}]},
    ]})
    df = responses(spark, [("Z_standings.json", body)])
    rows = ingest.explode_standings(df, "2026-11-21 04:00:00").collect()
    assert [(r.team_id, r.matchday, r.standing_type, r.line) for r in rows] == [(8, 7, "HOME", 1)]
    assert [r.n_skipped for r in ingest.skipped_standings_lines(df).collect()] == [4]


def test_quoted_scope_list(spark, tmp_path):
    # Made-up names with a comma, doubled quotes and a final backslash.
    (tmp_path / "scope.csv").write_text('competition_code,competition_name\nQ1,"The ""Big"" Cup, North"\nQ2,"Back\\"\nQ3,Plain\n')
    got = {r[0]: r[1] for r in read_competitions(spark, str(tmp_path / "scope.csv")).collect()}
    assert got == {"Q1": 'The "Big" Cup, North', "Q2": "Back\\", "Q3": "Plain"}


@pytest.mark.parametrize("name", ["plain", "with space", "per%cent+plus"])
def test_every_file_is_read_whatever_the_root(spark, tmp_path, monkeypatch, name):
    folder = tmp_path / name / "landing" / "2026-11-21" / "b1"
    folder.mkdir(parents=True)
    (folder / "A_teams.json").write_text("{}")
    (folder / "B_teams.json").write_text("")
    got = {(r.path, r.body) for r in read_responses(spark, str(tmp_path / name)).collect()}
    assert got == {("landing/2026-11-21/b1/A_teams.json", "{}"), ("landing/2026-11-21/b1/B_teams.json", "")}
