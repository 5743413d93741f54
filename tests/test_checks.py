"""Each check passes clean input and finds a planted fault."""

import datetime as dt

from fixturelake import schemas
from fixturelake.operators import quality as Q

FM = schemas.MART_CONTRACTS["fact_matches"]
T = dt.datetime(2026, 9, 1, 4)
D = dt.date(2026, 8, 1)


def fm_row(mid, home=1, away=0, winner="HOME_TEAM", status="FINISHED", duration="REGULAR", season=1, md=1,
           has_result=True, ht=(0, 0)):
    total = None if home is None or away is None else home + away
    return (mid, "T1", season, 1, 2, D, "REGULAR_SEASON", None, status, md, T, winner, duration, home, away,
            ht[0], ht[1], total, None, None, has_result, T)


def facts(spark, rows):
    return spark.createDataFrame(rows, FM)


def test_score_checks(spark):
    # Made-up faulty records planted among clean ones.
    df = facts(spark, [fm_row(1), fm_row(2, home=-1, winner="AWAY_TEAM"), fm_row(3, home=None, winner=None),
                       fm_row(4, home=0, away=2, winner="HOME_TEAM"), fm_row(5, home=1, away=1, winner="DRAW"),
                       fm_row(6, home=0, away=2, winner="HOME_TEAM", duration="PENALTY_SHOOTOUT")])
    assert [r.match_id for r in Q.check_scores_never_negative(df).collect()] == [2]
    assert [r.match_id for r in Q.check_results_have_scores(df).collect()] == [3]
    assert sorted(r.match_id for r in Q.check_winner_matches_score(df).collect()) == [3, 4]


def test_goals_plausible(spark):
    rows = [fm_row(i, home=1, away=0) for i in range(1, 101)] + [fm_row(200, home=9, away=4)]
    got = Q.check_goals_plausible(facts(spark, rows)).collect()
    by_kind = {r.match_id: (r.value, r.problem) for r in got}
    assert by_kind[200] == (13.0, "match has more than 12 goals")
    # 100 + 13 goals over 101 results: 1.1188... rounds to 1.12.
    assert by_kind[None] == (1.12, "season averages 1.12 goals over 101 results")
    clean = [fm_row(i, home=2, away=1) for i in range(1, 101)]
    assert Q.check_goals_plausible(facts(spark, clean)).count() == 0


def test_fixtures_complete(spark):
    # Four teams, a double round-robin of 12 fixtures over 6 matchdays.
    pairs = [(1, 2), (3, 4), (1, 3), (2, 4), (1, 4), (2, 3)]
    rows, mid = [], 1
    for leg in range(2):
        for i, (h, a) in enumerate(pairs):
            h, a = (h, a) if leg == 0 else (a, h)
            rows.append((mid, h, a, 1 + i // 2 + 3 * leg))
            mid += 1

    def frames(rs):
        fm = spark.createDataFrame([(m, "T1", 1, h, a, "REGULAR_SEASON", md) for m, h, a, md in rs],
                                   "match_id bigint, competition_code string, season_id bigint, home_team_id bigint, "
                                   "away_team_id bigint, stage string, matchday int")
        tm = spark.createDataFrame([(m, t, "T1", 1, "REGULAR_SEASON", is_home) for m, h, a, md in rs
                                    for t, is_home in ((h, True), (a, False))],
                                   "match_id bigint, team_id bigint, competition_code string, season_id bigint, "
                                   "stage string, is_home boolean")
        return fm, tm
    assert Q.check_fixtures_complete(*frames(rows)).count() == 0
    got = {r.problem for r in Q.check_fixtures_complete(*frames(rows[:-1])).collect()}
    assert "season has 11 fixtures over 6 matchdays for 4 teams" in got
    assert "matchday has 1 fixtures" in got
    assert "team has 2 home / 3 away games" in got


def standings(spark, rows):
    return spark.createDataFrame(rows, schemas.MART_CONTRACTS["fact_standings"])


def st_row(team, md, as_of, played, won=0, drawn=0, points=0):
    return ("T1", 1, team, md, as_of, played, won, drawn, played - won - drawn, 0, 0, 0, points, 1, T)


def test_standings_checks(spark):
    good = [st_row(1, 1, dt.date(2026, 8, 1), 1, 1, 0, 3), st_row(1, 2, dt.date(2026, 8, 8), 2, 1, 1, 4),
            st_row(2, 1, dt.date(2026, 8, 1), 1, 0, 0, 0), st_row(2, 2, dt.date(2026, 8, 8), 2, 0, 1, 1)]
    df = standings(spark, good)
    assert Q.check_points_consistent(df).count() == 0
    assert Q.check_snapshots_move_forward(df).count() == 0
    assert Q.check_matchdays_contiguous(df).count() == 0
    bad = good + [st_row(1, 4, dt.date(2026, 8, 5), 1, 0, 0, 2)]
    df = standings(spark, bad)
    assert [(r.team_id, r.matchday) for r in Q.check_points_consistent(df).collect()] == [(1, 4)]
    assert [(r.team_id, r.matchday) for r in Q.check_snapshots_move_forward(df).collect()] == [(1, 4)]
    assert Q.check_matchdays_contiguous(df).count() == 1


def test_generic_checks(spark):
    dims = spark.createDataFrame([(1, "A"), (1, "B"), (None, "C")], "team_id bigint, team_name string")
    facts_ = spark.createDataFrame([(10, 1), (11, 7), (12, None)], "match_id bigint, home_team_id bigint")
    models = {"dim_teams": dims, "fact_matches": facts_}
    assert [(r.model, r.column_name, r.n_null) for r in
            Q.check_not_null(models, {"dim_teams": ["team_id", "team_name"]}).collect()] == \
        [("dim_teams", "team_id", 1)]
    assert [(r.value, r.n_rows) for r in Q.check_unique(models, [("dim_teams", "team_id")]).collect()] == [("1", 2)]
    assert [(r.value, r.n_rows) for r in Q.check_relationships(
        models, [("fact_matches", "home_team_id", "dim_teams", "team_id")]).collect()] == [("7", 1)]
    grains = Q.check_unique_combination({"t": spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")},
                                        {"t": ["a", "b"]}).collect()
    assert [(r.grain, r.n_rows) for r in grains] == [("1|null", 2)]
    vals = Q.check_accepted_values({"t": spark.createDataFrame([("W",), ("w",), (None,)], "result string")},
                                   [("t", "result", ("W", "D", "L"))]).collect()
    assert [(r.value, r.n_rows) for r in vals] == [("w", 1)]


def test_contract(spark):
    df = spark.createDataFrame([(1, "x")], "team_id int, extra string")
    got = {(r.column_name, r.problem) for r in
           Q.check_contract(spark, {"m": df}, {"m": schemas.struct("team_id bigint, team_name string")}).collect()}
    assert got == {("team_id", "type"), ("team_name", "missing"), ("extra", "extra")}


def test_freshness(spark):
    runs = spark.createDataFrame([("a", dt.datetime(2026, 11, 20, 4), "success"),
                                  ("b", dt.datetime(2026, 11, 21, 4), "failed")],
                                 "run_id string, finished_at timestamp_ntz, status string")
    r = Q.source_freshness(runs, "2026-11-21 06:00:00").collect()[0]
    assert (r.age_seconds, r.state) == (26 * 3600, "pass")
    r = Q.source_freshness(runs, "2026-11-21 06:00:01").collect()[0]
    assert r.state == "warn"
    r = Q.source_freshness(runs.where("status = 'failed'"), "2026-11-21 06:00:00").collect()[0]
    assert r.state == "error" and r.last_success is None
