"""The season ledger, the refreshed match fact, the change feed and the field inventory.  All feeds are made up."""

import datetime as dt

import pytest

from feed import CODE, SEASON, landing_rows, matches_body, season_matches
from fixturelake import jobs, schemas, session
from fixturelake.operators import history
from fixturelake.plans import load, pipeline, publish
from fixturelake.plans.store import RawStore
from fixturelake.sources.landing import landed_responses


def differences(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def moved(matches, ids, season):
    return [{**m, "season": {**m["season"], "id": season}} if m["id"] in ids else m for m in matches]


@pytest.fixture(scope="module")
def loaded(spark):
    """Three accepted batches and a refused one; the second moves a match to season 502, the last moves it back."""
    session.prepare(spark)
    competitions = spark.createDataFrame([(CODE, "Test League")], "competition_code string, competition_name string")
    store = RawStore(spark, session.scratch_path(spark, "test-store")).seed({})
    first = season_matches()
    second = moved([m for m in season_matches(current=9) if m["id"] != 1029], {1000}, 502)
    second[1]["score"]["fullTime"]["home"] = 4
    bodies = {"2026-11-21": matches_body(first), "2026-11-22": matches_body(second), "2026-11-23": "[]", "2026-11-24": matches_body(second[1:] + first[:1])}
    # each batch is loaded by itself, as after a restart
    tables = []
    for i, (day, body) in enumerate(bodies.items()):
        rows = landing_rows(day, {f"{CODE}_matches.json": body}, i + 1)
        responses = landed_responses(spark.createDataFrame(rows, schemas.RESPONSES))
        load.nightly_load(spark, RawStore(spark, store.root), responses, competitions)
        tables.append(store.table("raw_matches", physical=True))
    return store, tables


def test_ledger_follows_matches_between_seasons(loaded):
    store, _ = loaded
    rows = {(r.drop_date.day, r.season_id): tuple(r)[3:] for r in store.table("seasons").collect()}
    at = {d: dt.datetime(2026, 11, d, 4) for d in (21, 22, 24)}
    assert rows == {
        (21, SEASON): (30, 0, 0, 30, 9, at[21]),
        # 1000 moved away and 1029 was deleted; only 1001 has another score
        (22, SEASON): (0, 1, 2, 28, 8, at[22]), (22, 502): (1, 0, 0, 1, 1, at[22]),
        (24, SEASON): (1, 0, 0, 29, 9, at[24]), (24, 502): (0, 0, 1, 0, 0, None)}


def test_refreshed_matches_equal_a_full_rebuild(spark, small_root):
    assert differences(jobs.refresh_matches(spark, small_root), pipeline.loaded(spark, small_root).after.fact_matches) == 0


def test_ledger_agrees_with_the_stored_matches(spark, small_root):
    ledger = jobs.season_ledger(spark, small_root).collect()
    last = {}
    for r in sorted(ledger, key=lambda r: r.drop_date or dt.date.min):
        key = (r.competition_code, r.season_id)
        if r.drop_date is not None:
            assert r.n_matches == last.get(key, 0) + r.added - r.removed
        last[key] = r.n_matches
    stored = pipeline.loaded(spark, small_root).store.table("raw_matches", physical=True).groupBy("competition_code", "_season_id").count()
    assert {k: n for k, n in last.items() if n} == {(r[0], r[1]): r[2] for r in stored.collect()}


def test_change_feed_leads_from_the_old_marts_to_the_new(spark, small_root, tmp_path):
    feed = jobs.mart_changes(spark, small_root, str(tmp_path))
    assert {r.mart for r in feed.select("mart").distinct().collect()} >= {"fact_matches", "fact_team_matches", "fact_standings"}
    w = pipeline.loaded(spark, small_root)
    before, after = w.before.marts(), w.after.marts()
    for name in schemas.MART_NAMES:
        rows = spark.read.parquet(str(tmp_path / name))
        same = None
        for k in schemas.MART_KEYS[name]:
            part = before[name][k].eqNullSafe(rows[k])
            same = part if same is None else same & part
        caught_up = before[name].join(rows, same, "left_anti").unionByName(rows.where("change <> 'removed'").drop("change"))
        assert differences(caught_up.drop("_loaded_at"), after[name].drop("_loaded_at")) == 0, name


def test_a_new_stamp_alone_is_no_change(spark):
    schema = schemas.struct(schemas.MART_CONTRACTS["fact_standings"])
    blank = {f: None for f in schema.fieldNames()}

    def table(*rows):
        return spark.createDataFrame([tuple({**blank, "competition_code": "AA", **r}.values()) for r in rows], schema)

    old = table({"team_id": 1, "_loaded_at": dt.datetime(2026, 1, 1)}, {"team_id": 2, "points": 3}, {"team_id": 3})
    new = table({"team_id": 1, "_loaded_at": dt.datetime(2026, 1, 2)}, {"team_id": 2}, {"team_id": None})
    got = publish.changed_mart_rows("fact_standings", old, new).select("change", "team_id", "points").collect()
    assert {tuple(r) for r in got} == {("changed", 2, None), ("removed", 3, None), ("added", None, None)}


def test_match_versions_are_typed_before_they_are_ordered(spark):
    given = spark.createDataFrame([], schemas.struct(schemas.RAW_SCHEMAS["raw_matches"]))
    changes = spark.createDataFrame([], schemas.struct(schemas.CHANGES))
    lines = history.match_history(given, changes)._jdf.queryExecution().analyzed().toString().splitlines()
    parsed = [i for i, line in enumerate(lines) if "parse_json" in line]
    assert parsed and max(i for i, line in enumerate(lines) if "Window" in line) < min(parsed)


def test_modelled_layers_are_built_once_for_all_jobs(spark, small_root):
    w = pipeline.LoadedWarehouse(spark, small_root)
    assert w.before is w.before
