"""Point-in-time league tables on small seasons with postponed and early games."""

import datetime as dt

from fixturelake.operators import standings as S

SCHEMA = ("match_id bigint, team_id bigint, competition_code string, season_id bigint, matchday int, "
          "kickoff_date date, stage string, has_result boolean, goals_for int, goals_against int, points int, "
          "result string, _loaded_at timestamp_ntz, is_home boolean")
LOADED = dt.datetime(2026, 9, 1, 4, 0)


def team_rows(matches):
    """Two team-grain rows per (matchday, home, away, day, score or None)."""
    rows = []
    for i, (md, home, away, day, score) in enumerate(matches, start=1):
        d = dt.date(2026, 8, day)
        for team, opp, is_home in ((home, away, True), (away, home, False)):
            if score is None:
                rows.append((i, team, "T1", 1, md, d, "REGULAR_SEASON", False, None, None, None, None, LOADED,
                             is_home))
                continue
            gf, ga = (score[0], score[1]) if is_home else (score[1], score[0])
            res = "W" if gf > ga else ("D" if gf == ga else "L")
            pts = {"W": 3, "D": 1, "L": 0}[res]
            rows.append((i, team, "T1", 1, md, d, "REGULAR_SEASON", True, gf, ga, pts, res, LOADED, is_home))
    return rows


def table(spark, matches):
    tm = spark.createDataFrame(team_rows(matches), SCHEMA)
    out = S.fact_standings(tm).collect()
    return {(r.matchday, r.team_id): (r.as_of_date, r.played, r.points, r.goal_difference, r.position)
            for r in out}


A, B, C, D = 1, 2, 3, 4


def check(got, expected):
    """``expected``: for each matchday the date and, by team, (played, points, goal difference, position)."""
    assert {md for md, _ in got} == set(expected)
    for md, (as_of, teams) in expected.items():
        for team, cells in teams.items():
            assert (got[(md, team)][0].isoformat(), *got[(md, team)][1:]) == (as_of, *cells), (md, team)


def test_game_played_after_the_next_round(spark):
    # A-C belongs to round 2 but is played on the 19th, so it counts only in the last table.
    got = table(spark, [
        (1, A, B, 3, (3, 1)), (1, C, D, 3, (0, 2)),
        (2, B, D, 10, (2, 2)), (2, A, C, 19, (1, 1)),
        (3, A, D, 17, (0, 1)), (3, B, C, 17, (4, 0)),
    ])
    check(got, {
        1: ("2026-08-03", {A: (1, 3, 2, 1), D: (1, 3, 2, 2), B: (1, 0, -2, 3), C: (1, 0, -2, 4)}),
        2: ("2026-08-10", {D: (2, 4, 2, 1), A: (1, 3, 2, 2), B: (2, 1, -2, 3), C: (1, 0, -2, 4)}),
        3: ("2026-08-19", {D: (3, 7, 3, 1), B: (3, 4, 2, 2), A: (3, 4, 1, 3), C: (3, 1, -6, 4)}),
    })


def test_half_played_round_and_shared_places(spark):
    # Half of round 2 is no majority: its table repeats the first, and its one result joins the third.
    got = table(spark, [
        (1, A, B, 2, (1, 0)), (1, C, D, 2, (1, 0)),
        (2, A, C, 9, (2, 2)), (2, B, D, 9, None),
        (3, A, D, 16, (2, 0)), (3, B, C, 16, (0, 0)),
    ])
    first = {A: (1, 3, 1, 1), C: (1, 3, 1, 1), B: (1, 0, -1, 3), D: (1, 0, -1, 3)}
    check(got, {
        1: ("2026-08-02", first),
        2: ("2026-08-02", first),
        3: ("2026-08-16", {A: (3, 7, 3, 1), C: (3, 5, 1, 2), B: (2, 1, -1, 3), D: (2, 0, -3, 4)}),
    })


def test_no_played_round_gives_no_rows(spark):
    # One result out of two fixtures is exactly half: not a played round.
    assert table(spark, [(1, A, B, 1, (1, 0)), (1, C, D, 1, None)]) == {}


def test_row_order_does_not_matter(spark):
    matches = [(1, A, B, 1, (2, 0)), (1, C, D, 1, (1, 1)), (2, A, C, 8, (0, 3)), (2, B, D, 8, (1, 1))]
    assert table(spark, matches) == table(spark, list(reversed(matches)))


def test_wins_equal_losses_and_goals_balance(spark):
    tm = spark.createDataFrame(team_rows([
        (1, A, B, 1, (2, 0)), (1, C, D, 1, (1, 1)), (2, A, C, 8, (0, 3)), (2, B, D, 8, (4, 1)),
    ]), SCHEMA)
    out = S.fact_standings(tm)
    for r in out.groupBy("matchday").agg({"won": "sum", "lost": "sum", "goals_for": "sum",
                                           "goals_against": "sum"}).collect():
        assert r["sum(won)"] == r["sum(lost)"]
        assert r["sum(goals_for)"] == r["sum(goals_against)"]


def test_plan_has_no_python_udf_or_cartesian_product(spark):
    tm = spark.createDataFrame(team_rows([(1, A, B, 1, (2, 0)), (1, C, D, 1, (1, 1))]), SCHEMA)
    plan = S.fact_standings(tm)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
