"""Results of marts, measures and reconciliation on a few rows worked out by hand."""

import datetime as dt

import pytest

from fixturelake import jobs, session
from fixturelake.operators import marts, merge, quality, serving, staging

SK = "competition_code string, season_id long"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_match_details_keep_matches_without_names_and_never_multiply_them(spark):
    matches = spark.createDataFrame(
        [(1, "AA", 7, 10, 11, day("2026-08-01"), "FINISHED", 2, 1), (2, "BB", 8, 11, None, day("2026-08-02"), "TIMED", None, None)],
        f"match_id long, {SK}, home_team_id long, away_team_id long, kickoff_date date, status string, home_score_ft int, away_score_ft int")
    competitions = spark.createDataFrame([("AA", "First"), ("AA", "First")], "competition_code string, competition_name string")
    seasons = spark.createDataFrame([("AA", 7, "2026/27"), ("AA", 8, "2027/28")], f"{SK}, season_label string")
    teams = spark.createDataFrame([(10, "North"), (11, "South"), (None, "Nobody")], "team_id long, team_name string")
    assert rows(serving.match_details(matches, competitions, seasons, teams)) == [
        (1, "First", "2026/27", day("2026-08-01"), "FINISHED", "North", "South", 2, 1),
        (2, None, None, day("2026-08-02"), "TIMED", "South", None, None, None)]


@pytest.fixture(scope="module")
def results(spark):
    """Three games of team 10, the last not yet played, and one of team 11."""
    at = [dt.datetime(2026, 8, d, 15) for d in (1, 8, 15)]
    return spark.createDataFrame(
        [(1, "AA", 7, 10, True, at[0], 3, 1, 3, "W"), (2, "AA", 7, 10, False, at[1], 0, 0, 1, "D"),
         (3, "AA", 7, 10, True, at[2], None, None, None, None), (1, "AA", 7, 11, False, at[0], 1, 3, 0, "L")],
        f"match_id long, {SK}, team_id long, is_home boolean, kickoff_utc timestamp_ntz, goals_for int, goals_against int, points int, result string")


def test_team_measures_split_home_and_away(results):
    assert rows(serving.team_measures(results)) == [("AA", 7, 10, 3, 3, 1, 4, 3, 1, 3, 0, 0, 1), ("AA", 7, 11, 1, 1, 3, 0, 0, 0, 0, 1, 3, 0)]


def test_team_form_is_newest_first_and_skips_open_games(results):
    assert rows(serving.team_form(results)) == [("AA", 7, 10, "D,W", 2), ("AA", 7, 11, "L", 1)]
    assert rows(serving.team_form(results, 1)) == [("AA", 7, 10, "D", 1), ("AA", 7, 11, "L", 1)]


def test_match_measures_count_results_only(spark):
    matches = spark.createDataFrame(
        [("AA", 7, True, 4, "HOME_TEAM"), ("AA", 7, True, 0, "DRAW"), ("AA", 7, False, None, None), ("BB", 8, False, None, None)],
        f"{SK}, has_result boolean, total_goals_ft int, winner string")
    assert rows(serving.match_measures(matches)) == [("AA", 7, 2, 4, 0.5)]


STANDINGS = f"{SK}, team_id long, matchday int, played int, points int, goal_difference int, goals_for int"
PROVIDER = f"{SK}, team_id long, matchday int, standing_type string, played_games int, points int, goal_difference int, goals_for int"


@pytest.fixture(scope="module")
def tables(spark):
    """Team 10 has one awarded game, team 11 a point too many, and season 9 is unknown to the provider."""
    derived = spark.createDataFrame(
        [("AA", 7, 10, 1, 1, 3, 1, 1), ("AA", 7, 10, 2, 2, 6, 4, 4), ("AA", 7, 11, 2, 2, 1, -1, 1), ("AA", 9, 10, 1, 1, 3, 1, 1)], STANDINGS)
    official = spark.createDataFrame(
        [("AA", 7, 10, 1, "TOTAL", 9, 9, 9, 9), ("AA", 7, 10, 2, "TOTAL", 1, 3, 1, 1), ("AA", 7, 11, 2, "TOTAL", 2, 0, -1, 1),
         ("AA", 7, 11, 2, "HOME", 1, 0, -1, 0), ("AA", 7, 12, 2, "TOTAL", 0, 0, 0, 0)], PROVIDER)
    games = spark.createDataFrame(
        [("AA", 7, 10, "REGULAR_SEASON", "AWARDED", 3, 3, 3, True), ("AA", 7, 10, "REGULAR_SEASON", "FINISHED", 3, 1, 1, True),
         ("AA", 7, 10, "FINAL", "AWARDED", 3, 3, 3, True), ("AA", 7, 11, "REGULAR_SEASON", "FINISHED", 1, -1, 1, True)],
        f"{SK}, team_id long, stage string, status string, points int, goal_difference int, goals_for int, has_result boolean")
    return derived, games, official


def test_awarded_games_leave_the_latest_table(tables):
    derived, games, _ = tables
    assert rows(quality.without_awarded(derived, games)) == [("AA", 7, 10, 1, 3, 1, 1), ("AA", 7, 11, 2, 1, -1, 1), ("AA", 9, 10, 1, 3, 1, 1)]


def test_reconciliation_lists_teams_that_differ_or_are_missing(tables):
    derived, games, official = tables
    assert rows(quality.comparable_seasons(derived, official)) == [("AA", 7)]
    assert rows(quality.reconcile_standings(derived, games, official)) == [
        ("AA", 7, 11, 2, 2, 1, 0, -1, -1, 1, 1), ("AA", 7, 12, None, 0, None, 0, None, 0, None, 0)]


def test_latest_snapshot_takes_each_source_at_its_last_matchday(tables):
    derived, _, official = tables
    assert rows(serving.latest_snapshot(derived, official)) == [
        ("derived", "AA", 7, 10, 2, 2, 6, 4, 4), ("derived", "AA", 7, 11, 2, 2, 1, 1, -1), ("derived", "AA", 9, 10, 1, 1, 3, 1, 1),
        ("provider", "AA", 7, 10, 2, 1, 3, 1, 1), ("provider", "AA", 7, 11, 2, 2, 0, 1, -1), ("provider", "AA", 7, 12, 2, 0, 0, 0, 0)]


def test_calendar_spans_seasons_and_matches(spark):
    seasons = spark.createDataFrame([(day("2026-12-31"), None), (None, day("2027-01-02"))], "season_start_date date, season_end_date date")
    matches = spark.createDataFrame([(day("2027-01-03"),), (None,)], "kickoff_date date")
    bounds = marts.calendar_bounds(seasons, matches)
    assert rows(bounds) == [(day("2026-12-31"), day("2027-01-03"))]
    assert [tuple(r) for r in marts.dim_date(bounds).orderBy("date_day").collect()][::3] == [
        (day("2026-12-31"), 2026, 4, 12, "December", day("2026-12-01"), 4, "Thursday", False, day("2026-12-28")),
        (day("2027-01-03"), 2027, 1, 1, "January", day("2027-01-01"), 7, "Sunday", True, day("2026-12-28"))]
    assert marts.dim_date(marts.calendar_bounds(seasons.limit(0), matches.limit(0))).count() == 0


def test_delete_guard_allows_exactly_the_limit(spark):
    responses = spark.createDataFrame([("a", "AA"), ("b", "BB"), ("c", "CC")], "path string, competition_code string")
    stale = spark.createDataFrame([("a",)] * 5 + [("b",)] * 6, "path string")
    assert rows(merge.guard_deletes(responses, stale)) == [("a", "AA", 5, False), ("b", "BB", 6, True), ("c", "CC", 0, False)]


def test_staged_teams_and_standings_read_odd_payloads(spark):
    session.prepare(spark)
    at = dt.datetime(2026, 8, 1, 4)
    teams = spark.createDataFrame([(1, "AA", '{"name": "North", "founded": "old", "area": {"name": "Hill"}}', "f", at), (2, "AA", None, "f", at)],
                                  "team_id long, competition_code string, payload string, _source_file string, _loaded_at timestamp_ntz")
    assert rows(staging.stg_teams(teams).select("team_id", "team_name", "founded_year", "area_name")) == [(1, "North", None, "Hill"), (2, None, None, None)]
    lines = spark.createDataFrame([("AA", 7, 1, 3, kind, None, None, '{"points": 4, "team": {"name": "North"}}', "f", at) for kind in ("TOTAL", "HOME")],
                                  f"{SK}, team_id long, matchday int, standing_type string, stage string, group_name string, payload string, _source_file string, _loaded_at timestamp_ntz")
    assert rows(staging.stg_standings(lines).select("standing_type", "is_total_standing", "points", "team_name")) == [
        ("HOME", False, 4, "North"), ("TOTAL", True, 4, "North")]


def test_scope_takes_wanted_codes_endpoints_and_season(spark, small_root):
    every = jobs.select_scope(spark, small_root).collect()
    assert every and all(r.season_year is None for r in every)
    code = min(r.competition_code for r in every)
    chosen = jobs.select_scope(spark, small_root, codes=[code], endpoints=("matches",)).collect()
    assert sorted(r.path for r in chosen) == sorted(r.path for r in every if r.competition_code == code and r.endpoint == "matches")
    with pytest.raises(ValueError):
        jobs.select_scope(spark, small_root, codes=["no such code"]).collect()
