"""Run-log reads, table counts and semi-additive reads of the league table."""

import datetime as dt

from fixturelake import schemas
from fixturelake.operators import quality, serving


def test_recent_runs_are_the_newest(spark):
    runs = spark.createDataFrame(
        [(f"r{i}", dt.datetime(2026, 11, i, 4), dt.datetime(2026, 11, i, 5), "success", None, False, 3, 10, 1, 0, None)
         for i in range(1, 9)], schemas.struct(schemas.LOAD_RUNS))
    got = [r.run_id for r in serving.recent_runs(runs, 5).collect()]
    assert sorted(got) == ["r4", "r5", "r6", "r7", "r8"]
    assert serving.recent_runs(runs.limit(2), 5).count() == 2


def test_table_counts_include_empty_tables(spark):
    full = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    empty = spark.createDataFrame([], "x int")
    got = {r.table_name: r.n_rows for r in quality.table_counts({"full": full, "empty": empty}).collect()}
    assert got == {"full": 3, "empty": 0}


def test_standings_as_of_takes_latest_snapshot_never_a_sum(spark):
    T = dt.datetime(2026, 9, 1)
    rows = [("T1", 1, 7, 1, dt.date(2026, 8, 1), 1, 0, 0, 1, 0, 1, -1, 0, 2, T),
            ("T1", 1, 7, 2, dt.date(2026, 8, 8), 2, 1, 0, 1, 2, 1, 1, 3, 1, T),
            ("T1", 1, 7, 3, dt.date(2026, 8, 8), 2, 1, 0, 1, 2, 1, 1, 3, 1, T),
            ("T1", 1, 7, 4, dt.date(2026, 8, 15), 3, 2, 0, 1, 4, 1, 3, 6, 1, T)]
    st = spark.createDataFrame(rows, schemas.struct(schemas.MART_CONTRACTS["fact_standings"]))
    got = serving.standings_as_of(st, "2026-08-10").collect()
    assert [(r.matchday, r.played, r.points) for r in got] == [(3, 2, 3)]
    assert serving.standings_as_of(st, "2026-07-01").count() == 0
