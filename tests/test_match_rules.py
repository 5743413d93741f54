"""Which statuses count as results, points from the winner, status repair."""

import datetime as dt
import json

from fixturelake.operators import intermediate, marts, staging

RAW = "match_id bigint, competition_code string, payload string, _source_file string, _loaded_at timestamp_ntz"
LOADED = dt.datetime(2026, 9, 1, 4, 0)


def raw(spark, payloads):
    rows = [(i, "T1", json.dumps(p), "T1_matches.json", LOADED) for i, p in enumerate(payloads, start=1)]
    return spark.createDataFrame(rows, RAW)


def match(status, winner, home, away):
    return {"status": status, "utcDate": "2026-08-01T14:00:00Z", "stage": "REGULAR_SEASON",
            "score": {"winner": winner, "fullTime": {"home": home, "away": away}}}


def test_which_statuses_count(spark):
    # Made-up games: a result needs a final status, whatever goals are known so far.
    games = {("FINISHED", "DRAW", 3, 3): (True, 1, 1, 6), ("FINISHED", "AWAY_TEAM", 0, 4): (True, 0, 3, 4),
             ("AWARDED", "HOME_TEAM", 3, 0): (True, 3, 0, 3), ("PAUSED", "AWAY_TEAM", 1, 3): (False, None, None, 4),
             ("CANCELLED", None, None, None): (False, None, None, None), ("TIMED", None, None, None): (False, None, None, None)}
    df = intermediate.int_matches(staging.stg_matches(raw(spark, [match(*g) for g in games])))
    got = {r.match_id: (r.has_result, r.home_points, r.away_points, r.total_goals_ft) for r in df.collect()}
    assert got == dict(enumerate(games.values(), start=1))


def test_points_follow_winner_and_result_follows_score(spark):
    # A made-up contradicting record: the winner field disagrees with the score.
    df = marts.fact_team_matches(intermediate.int_matches(staging.stg_matches(raw(spark, [
        match("FINISHED", "AWAY_TEAM", 2, 1)]))))
    got = {r.is_home: (r.points, r.result, r.goal_difference) for r in df.collect()}
    assert got == {True: (0, "W", 1), False: (3, "L", -1)}


def test_status_repair_keeps_original(spark):
    kickoff = "2027-02-20T18:45:00Z"
    df = staging.stg_matches(raw(spark, [{"status": s, "utcDate": kickoff} for s in ("2027-02-20 18:45:00Z", "SUSPENDED")]))
    assert {r.match_id: (r.status, r.status_raw) for r in df.collect()} == {
        1: ("SCHEDULED", "2027-02-20 18:45:00Z"), 2: ("SUSPENDED", "SUSPENDED")}


def test_kickoff_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = staging.stg_matches(raw(spark, [{"status": "FINISHED", "utcDate": "2026-09-13T23:30:00Z"}]))
        r = df.collect()[0]
        assert r.kickoff_date == dt.date(2026, 9, 13)
        assert r.kickoff_utc == dt.datetime(2026, 9, 13, 23, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_season_label(spark):
    df = spark.createDataFrame([
        ("A", 1, dt.date(2025, 3, 1), dt.date(2025, 12, 1), 3),
        ("A", 2, dt.date(2024, 8, 1), dt.date(2025, 5, 1), 5),
        ("A", 3, None, dt.date(2025, 5, 1), 5),
    ], "competition_code string, season_id bigint, season_start_date date, season_end_date date, "
       "season_current_matchday int")
    got = {r.season_id: r.season_label for r in intermediate.int_seasons(df).collect()}
    assert got == {1: "2025", 2: "2024/25", 3: None}
