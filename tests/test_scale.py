"""Work that is done once, or spread over all cores, however large the tables are."""

from fixturelake import schemas, session
from fixturelake.model import Model
from fixturelake.operators import merge
from fixturelake.plans import load, pipeline, publish, store
from fixturelake.sources.landing import landed_responses
from fixturelake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_typed_matches_are_saved_by_column(spark, small_root):
    assert Model.from_root(spark, small_root).stg_matches.inputFiles()


def test_stored_league_table_is_built_once(spark, small_root):
    w = pipeline.loaded(spark, small_root)
    assert w.stored_standings is w.stored_standings and "Window" not in plan(w.stored_standings)


def test_league_table_unfolds_matches_into_sides_once(spark, small_root):
    assert "Generate" not in plan(Model.from_root(spark, small_root).fact_standings)


def test_payloads_are_parsed_once_for_comparison(spark, small_root):
    rows = merge.with_digest(read_table(spark, small_root, "raw_matches"), "match").select("match_id", "_canon")
    assert plan(rows).lower().count("parse_json") + plan(rows).count("parseJson") == 1


def test_landed_bodies_are_spread_over_all_cores(spark, small_root):
    rows = landed_responses(read_table(spark, small_root, "responses"))
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_gate_unfolds_listed_matches_once(spark, small_root):
    w = pipeline.LoadedWarehouse(spark, small_root)
    failures = load.batch_failures(w.responses, w.competitions, w.given("raw_matches"), load.batch_loaded_at(load.drop_dates(w.responses)[0]))
    assert "Generate" not in plan(failures)


def test_change_feed_shuffles_whole_rows_of_changed_keys_only(spark):
    struct = schemas.struct(schemas.MART_CONTRACTS["fact_matches"])

    def mart(*rows):
        return spark.createDataFrame([tuple(r.get(c) for c in struct.fieldNames()) for r in rows], struct)

    # a score that moves to the other side leaves the same values beside the nulls
    before = mart({"match_id": 1, "home_score_ft": 2}, {"match_id": 2}, {"match_id": None}, {"match_id": 4}, {"match_id": 4})
    after = mart({"match_id": 1, "away_score_ft": 2}, {"match_id": 2}, {"match_id": None}, {"match_id": 5})
    feed = publish.changed_mart_rows("fact_matches", before, after)
    assert {(r.match_id, r.change) for r in feed.collect()} == {(1, "changed"), (4, "removed"), (5, "added")} and feed.count() == 3
    assert "LeftSemi" in plan(feed)


def test_stored_files_stay_small_enough_to_parse_in_many_tasks(spark, small_root, monkeypatch):
    monkeypatch.setattr(store, "FILE_ROWS", 100)
    matches = read_table(spark, small_root, "raw_matches")
    kept = store.RawStore(spark, session.scratch_path(spark, "test-store")).seed({"raw_matches": matches}).table("raw_matches")
    assert len(kept.inputFiles()) >= matches.count() / 100 and kept.exceptAll(matches).isEmpty()
