"""Batches are kept whole, traced to their responses, and undone when late files land.  All feeds are made up."""

import datetime as dt
import os

import pytest

from feed import CODE, landing_rows, matches_body, season_matches, standings_body, teams_body
from fixturelake import session
from fixturelake.operators.history import match_history
from fixturelake.plans import load, nightly
from fixturelake.plans.store import RAW_TABLES, RawStore, partition_folder
from fixturelake.sources.landing import landed_responses

RESPONSES = "response_id bigint, path string, landed_at timestamp_ntz, body string"
MATCHES = f"{CODE}_matches.json"


@pytest.fixture()
def env(spark):
    session.prepare(spark)
    competitions = spark.createDataFrame([(CODE, "Test League")], "competition_code string, competition_name string")
    return spark, competitions, RawStore(spark, session.scratch_path(spark, "test-store")).seed({})


def landed(spark, days):
    rows = []
    for day, bodies in days.items():
        rows += landing_rows(day, bodies, len(rows) + 1)
    return landed_responses(spark.createDataFrame(rows, RESPONSES))


def edited(goals, without=()):
    matches = [m for m in season_matches() if m["id"] not in without]
    matches[0]["score"]["fullTime"]["home"] = goals
    return matches_body(matches)


def contents(store):
    return {n: sorted(map(str, store.table(n).collect())) for n in (*RAW_TABLES, "load_runs")}


@pytest.mark.parametrize("tables", [0, 1, 2])
def test_a_stop_inside_a_batch_leaves_the_state_before_it(env, tables):
    spark, competitions, store = env
    days = {"2026-11-21": {MATCHES: edited(1), f"{CODE}_teams.json": teams_body()},
            "2026-11-22": {MATCHES: edited(4, {1029}), f"{CODE}_teams.json": teams_body(5), f"{CODE}_standings.json": standings_body()}}
    load.nightly_load(spark, store, landed(spark, {"2026-11-21": days["2026-11-21"]}), competitions)
    before = contents(store)
    with pytest.raises(load.StopLoad):
        load.nightly_load(spark, store, landed(spark, days), competitions, stop_at=(dt.date(2026, 11, 22), tables))
    assert contents(store) == before
    load.nightly_load(spark, store, landed(spark, days), competitions)
    unbroken = RawStore(spark, session.scratch_path(spark, "test-store")).seed({})
    load.nightly_load(spark, unbroken, landed(spark, days), competitions)
    assert contents(store) == contents(unbroken) != before


def test_changes_are_traced_to_responses_and_kept_as_versions(env):
    spark, competitions, store = env
    given = store.table("raw_matches")
    load.nightly_load(spark, store, landed(spark, {
        "2026-11-21": {MATCHES: edited(1), f"{CODE}_standings.json": standings_body(drop_team_id=True)},
        "2026-11-22": {MATCHES: edited(4, {1029}), f"{CODE}_matches_2026.json": edited(5, {1028, 1029})},
        "2026-11-23": {MATCHES: "not json"},
        "2026-11-24": {MATCHES: edited(5)}}), competitions)
    report = {(str(r.drop_date), os.path.basename(r.path)): tuple(r)[4:] for r in store.table("reports").collect()}
    assert report == {
        ("2026-11-21", MATCHES): ("success", None, 30, 0, 30, 0), ("2026-11-21", f"{CODE}_standings.json"): ("success", None, 15, 3, 15, 0),
        # both responses change match 1000 and leave out 1029; the last by path counts
        ("2026-11-22", MATCHES): ("success", None, 29, 0, 0, 0), ("2026-11-22", f"{CODE}_matches_2026.json"): ("success", None, 28, 0, 1, 1),
        ("2026-11-23", MATCHES): ("failed", "unreadable", 0, 0, 0, 0), ("2026-11-24", MATCHES): ("success", None, 30, 0, 1, 0)}
    history = match_history(given, store.table("changes")).where("match_id in (1000, 1029)").orderBy("match_id", "version").collect()
    at = [dt.datetime(2026, 11, d, 4) for d in (21, 22, 24)]
    assert [(r.match_id, r.version, r.valid_from, r.valid_to, r.ended_by, r.home_score_ft) for r in history] == [
        (1000, 1, at[0], at[1], "changed", 1), (1000, 2, at[1], None, None, 5), (1029, 1, at[0], at[1], "deleted", None), (1029, 2, at[2], None, None, None)]
    current = match_history(given, store.table("changes")).where("valid_to is null")
    assert {r.match_id for r in current.collect()} == {r.match_id for r in store.table("raw_matches").collect()}


def test_pending_batches_are_stored_in_one_write_and_count_one_by_one(env):
    spark, competitions, store = env
    days = {"2026-11-21": {MATCHES: edited(1)}, "2026-11-22": {MATCHES: edited(4, {1028, 1029})},
            "2026-11-23": {MATCHES: edited(5, set(range(1010, 1020)))}, "2026-11-24": {MATCHES: edited(4, {1027})}}
    together = load.nightly_load(spark, store, landed(spark, days), competitions)
    assert [(r.status, r.rows_changed, r.rows_deleted) for r in together] == [("success", 30, 0), ("success", 1, 2), ("failed", 0, 0), ("success", 2, 1)]
    assert len(store.names(f"{store.root}/raw_matches")) == 1
    single = RawStore(spark, session.scratch_path(spark, "test-store")).seed({})
    for day, bodies in days.items():
        load.nightly_load(spark, single, landed(spark, {day: bodies}), competitions)
    assert contents(store) == contents(single)


def test_a_bad_response_fails_only_its_season(env):
    spark, competitions, store = env
    runs = load.scoped_load(store, landed(spark, {"2026-11-21": {MATCHES: edited(1), f"{CODE}_matches_2025.json": "[]"}}), competitions)
    assert [(r.batch.season, r.status, r.rows_changed) for r in runs] == [(2025, "failed", 0), (None, "success", 30)]
    assert {(r.season, r.status) for r in store.table("load_runs").collect()} == {(2025, "failed"), (None, "success")}


def test_a_night_is_saved_only_if_all_checks_pass(env, monkeypatch):
    spark, competitions, store = env
    days = landed(spark, {"2026-11-21": {MATCHES: edited(1), f"{CODE}_teams.json": teams_body()}, "2026-11-22": {MATCHES: "[]"}})
    found = {"check_unique": 2, "check_not_null": 0}
    monkeypatch.setattr(nightly.publish, "violations", lambda *_: found)
    before = contents(store)
    assert [tuple(r)[1:] for r in nightly.run_nights(store, days, competitions).collect()] == [("error", "success", 1, False), ("error", "failed", None, False)]
    assert contents(store) == before
    found["check_unique"] = 0
    assert [tuple(r)[1:] for r in nightly.run_nights(store, days, competitions).collect()] == [("error", "success", 0, True), ("pass", "failed", None, False)]
    assert store.table("raw_matches").count() == store.table("fact_matches").count() == 30 and store.table("load_runs").count() == 1


def test_folders_are_named_as_spark_names_them(env):
    spark, _, store = env
    codes = ["A&B", "É1", "(X)", "a b%", "plain"]
    teams = spark.createDataFrame([(i, c, "{}", "f", None) for i, c in enumerate(codes)], store.table("raw_teams").schema)
    state = store.put(store.state(), "raw_teams", teams)
    assert set(state.tables["raw_teams"]) == {partition_folder(spark, c) for c in codes}
    # all but one lose their rows
    state = store.put(state, "raw_teams", teams.where("team_id = 1"), teams.where("team_id < 4"))
    assert {r.competition_code for r in store.table("raw_teams", state=state).collect()} == {"É1", "plain"}


def write(root, day, bodies):
    folder = root / "landing" / day / "b1"
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in bodies.items():
        (folder / name).write_text(body)
