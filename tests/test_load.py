"""Load scenarios: first load, reloads, edits, deletes, the delete guard, failures."""

import json

import pytest

from feed import CODE, landing_rows, match, matches_body, season_matches, standings_body, teams_body
from fixturelake import session
from fixturelake.plans import load
from fixturelake.plans.store import RawStore
from fixturelake.sources.landing import landed_responses

RESP = "response_id bigint, path string, landed_at timestamp_ntz, body string"


@pytest.fixture()
def env(spark):
    session.prepare(spark)
    comps = spark.createDataFrame([(CODE, "Test League"), ("OTH1", "Other League")],
                                  "competition_code string, competition_name string")
    store = RawStore(spark, session.scratch_path(spark, "test-store")).seed({})
    return spark, comps, store


def run(env, days):
    spark, comps, store = env
    rows, rid = [], 1
    for day, bodies in days:
        rows += landing_rows(day, bodies, rid)
        rid += len(bodies)
    landed = landed_responses(spark.createDataFrame(rows, RESP))
    return load.nightly_load(spark, store, landed, comps)


def stamps(store):
    return {r.match_id: (r._loaded_at.date().isoformat(), r.payload) for r in store.table("raw_matches").collect()}


def test_first_load_then_identical_reload(env):
    body = matches_body(season_matches())
    res = run(env, [("2026-11-21", {f"{CODE}_matches.json": body})])
    assert (res[0].status, res[0].rows_received, res[0].rows_changed, res[0].rows_deleted) == ("success", 30, 30, 0)
    before = stamps(env[2])
    res = run(env, [("2026-11-22", {f"{CODE}_matches.json": body})])
    assert (res[0].status, res[0].rows_changed) == ("success", 0)
    assert stamps(env[2]) == before


def test_edit_volatile_only_and_reordered_keys(env):
    run(env, [("2026-11-21", {f"{CODE}_matches.json": matches_body(season_matches())})])
    volatile = season_matches(updated="2026-11-22T01:00:00Z", current=4)
    reordered = json.dumps({"matches": volatile[::-1], "resultSet": {"count": 30}}, sort_keys=True)
    res = run(env, [("2026-11-22", {f"{CODE}_matches.json": reordered})])
    assert res[0].rows_changed == 0
    edited = season_matches()
    edited[0]["score"]["fullTime"]["home"] = 5
    res = run(env, [("2026-11-23", {f"{CODE}_matches.json": matches_body(edited)})])
    assert res[0].rows_changed == 1
    got = stamps(env[2])
    assert got[1000][0] == "2026-11-23" and got[1001][0] == "2026-11-21"


def test_deletes_and_the_guard(env):
    run(env, [("2026-11-21", {f"{CODE}_matches.json": matches_body(season_matches())})])
    unplayed = [m for m in season_matches() if m["status"] == "TIMED"]
    played = [m for m in season_matches() if m["status"] == "FINISHED"]
    five_gone = played + unplayed[5:]
    res = run(env, [("2026-11-22", {f"{CODE}_matches.json": matches_body(five_gone)})])
    assert (res[0].status, res[0].rows_deleted) == ("success", 5)
    assert env[2].table("raw_matches").count() == 25
    six_gone = played + unplayed[11:]
    res = run(env, [("2026-11-23", {f"{CODE}_matches.json": matches_body(six_gone)})])
    assert res[0].status == "failed" and "too_many_deletes" in res[0].failures
    assert env[2].table("raw_matches").count() == 25


def test_bad_response_rejects_whole_batch(env):
    res = run(env, [("2026-11-21", {f"{CODE}_matches.json": matches_body(season_matches()),
                                    f"{CODE}_teams.json": teams_body(),
                                    f"{CODE}_standings.json": json.dumps({"season": {"id": 5},
                                                                          "standings": "oops"}),
                                    "ZZZ9_teams.json": teams_body()})])
    assert res[0].status == "failed"
    assert res[0].failures == f"{CODE}/standings: not_a_list\nZZZ9/teams: unknown_code"
    store = env[2]
    assert store.table("raw_matches").count() == 0 and store.table("raw_teams").count() == 0


def test_standings_lines_and_skips(env):
    res = run(env, [("2026-11-21", {f"{CODE}_standings.json": standings_body(drop_team_id=True),
                                    f"{CODE}_teams.json": teams_body()})])
    assert res[0].status == "success"
    st = env[2].table("raw_standings")
    assert {r.standing_type: r["count"] for r in st.groupBy("standing_type").count().collect()} == \
        {"TOTAL": 5, "HOME": 5, "AWAY": 5}
    assert res[0].rows_received == 6 + 15


def test_duplicate_match_in_one_list_counts_once(env):
    ms = season_matches()
    res = run(env, [("2026-11-21", {f"{CODE}_matches.json": matches_body(ms + [match(1000, 1, 1, 6)])})])
    assert res[0].rows_changed == 30
    assert env[2].table("raw_matches").count() == 30
