"""Runnable jobs: each takes a session and a folder of stored tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
runs one operator or pipeline over the whole of them and returns the
result as a lazy DataFrame with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fixturelake import schemas as _schemas
from fixturelake import session
from fixturelake.model import Model
from fixturelake.operators import history as H
from fixturelake.operators import ingest as I
from fixturelake.operators import inventory
from fixturelake.operators import marts as M
from fixturelake.operators import merge as MG
from fixturelake.operators import quality as Q
from fixturelake.operators import serving as V
from fixturelake.operators import staging
from fixturelake.operators import standings as S
from fixturelake.plans import load as L
from fixturelake.plans import nightly as N
from fixturelake.plans import pipeline as P
from fixturelake.plans import publish as PB
from fixturelake.plans import refresh as R
from fixturelake.plans.store import RAW_TABLES, RawStore
from fixturelake.sources.landing import landed_responses
from fixturelake.sources.tables import read_table


def _model(spark: SparkSession, root: str) -> Model:
    return Model.from_root(session.prepare(spark), root)


# ----- staging, intermediate and marts ------------------------------------

def stg_matches(spark, root):
    return _model(spark, root).stg_matches


def normalise_status(spark, root):
    return staging.normalise_status(_model(spark, root).raw_matches)


def stg_teams(spark, root):
    return _model(spark, root).stg_teams


def stg_standings(spark, root):
    return _model(spark, root).stg_standings


def int_matches(spark, root):
    return _model(spark, root).int_matches


def int_seasons(spark, root):
    return _model(spark, root).int_seasons


def dim_competitions(spark, root):
    return _model(spark, root).dim_competitions


def dim_teams(spark, root):
    return _model(spark, root).dim_teams


def dim_seasons(spark, root):
    return _model(spark, root).dim_seasons


def calendar_bounds(spark, root):
    return _model(spark, root).calendar_bounds


def dim_date(spark, root):
    return _model(spark, root).dim_date


def fact_matches(spark, root):
    return _model(spark, root).fact_matches


def fact_team_matches(spark, root):
    return _model(spark, root).fact_team_matches


def side_result(spark, root):
    return M.side_result(_model(spark, root).fact_team_matches)


# ----- standings steps ----------------------------------------------------

def _tm(spark, root):
    return _model(spark, root).fact_team_matches


def league_results(spark, root):
    return S.league_results(_tm(spark, root)).select(
        "match_id", "is_home", "team_id", "competition_code", "season_id", "kickoff_date", "matchday",
        "goals_for", "goals_against", "points", "result", "_loaded_at")


def round_progress(spark, root):
    return S.round_progress(_tm(spark, root))


def round_medians(spark, root):
    return S.round_medians(S.league_results(_tm(spark, root)))


def round_ends(spark, root):
    res = S.league_results(_tm(spark, root))
    return S.round_ends(res, S.round_medians(res))


def latest_round(spark, root):
    return S.latest_round(S.round_progress(_tm(spark, root)))


def _labels(tm):
    res = S.league_results(tm)
    progress = S.round_progress(tm)
    return S.round_labels(progress, S.latest_round(progress), S.round_ends(res, S.round_medians(res)))


def round_labels(spark, root):
    return _labels(_tm(spark, root))


def snapshot_dates(spark, root):
    return S.snapshot_dates(_labels(_tm(spark, root)))


def season_bounds(spark, root):
    return S.season_bounds(_tm(spark, root))


def _windows(tm):
    return S.snapshot_windows(S.snapshot_dates(_labels(tm)), S.season_bounds(tm))


def snapshot_windows(spark, root):
    return _windows(_tm(spark, root))


def snapshot_intervals(spark, root):
    return S.snapshot_intervals(_windows(_tm(spark, root)))


def bucket_results(spark, root):
    tm = _tm(spark, root)
    return S.bucket_results(S.league_results(tm), S.snapshot_intervals(_windows(tm)))


def _deltas(tm):
    return S.snapshot_deltas(S.league_results(tm), S.snapshot_intervals(_windows(tm)))


def snapshot_deltas(spark, root):
    return _deltas(_tm(spark, root))


def _scaffold(tm):
    return S.team_scaffold(S.league_results(tm), _windows(tm), _deltas(tm))


def team_scaffold(spark, root):
    return _scaffold(_tm(spark, root))


def cumulative_totals(spark, root):
    return S.cumulative_totals(_scaffold(_tm(spark, root)))


def league_position(spark, root):
    return S.league_position(S.cumulative_totals(_scaffold(_tm(spark, root)))).select(
        "competition_code", "season_id", "team_id", "matchday", "points", "goal_difference", "goals_for",
        "position")


def fact_standings(spark, root):
    return _model(spark, root).fact_standings


# ----- data-quality checks ------------------------------------------------



def _check_models(m: Model):
    """Models by name, each built only when a check asks for it."""
    return m.layers()


def check_not_null(spark, root):
    return Q.check_not_null(_check_models(_model(spark, root)), Q.NOT_NULL_COLUMNS)


def check_unique(spark, root):
    return Q.check_unique(_check_models(_model(spark, root)), Q.UNIQUE_COLUMNS)


def check_unique_combination(spark, root):
    return Q.check_unique_combination(_check_models(_model(spark, root)), Q.UNIQUE_GRAINS)


def check_accepted_values(spark, root):
    return Q.check_accepted_values(_check_models(_model(spark, root)), Q.ACCEPTED_VALUES)


def check_relationships(spark, root):
    return Q.check_relationships(_check_models(_model(spark, root)), Q.RELATIONSHIPS)


def check_contract(spark, root):
    m = _model(spark, root)
    contracts = {k: _schemas.struct(v) for k, v in _schemas.MART_CONTRACTS.items()}
    return Q.check_contract(m.spark, m.marts(), contracts)


def check_scores_never_negative(spark, root):
    return Q.check_scores_never_negative(_model(spark, root).fact_matches)


def check_results_have_scores(spark, root):
    return Q.check_results_have_scores(_model(spark, root).fact_matches)


def check_winner_matches_score(spark, root):
    return Q.check_winner_matches_score(_model(spark, root).fact_matches)


def check_season_attributes(spark, root):
    return Q.check_season_attributes(_model(spark, root).stg_matches)


def check_points_consistent(spark, root):
    return Q.check_points_consistent(_model(spark, root).fact_standings)


def check_snapshots_move_forward(spark, root):
    return Q.check_snapshots_move_forward(_model(spark, root).fact_standings)


def check_fixtures_complete(spark, root):
    m = _model(spark, root)
    return Q.check_fixtures_complete(m.fact_matches, m.fact_team_matches)


def check_goals_plausible(spark, root):
    return Q.check_goals_plausible(_model(spark, root).fact_matches)


def check_matchdays_contiguous(spark, root):
    return Q.check_matchdays_contiguous(_model(spark, root).fact_standings)


def without_awarded(spark, root):
    m = _model(spark, root)
    return Q.without_awarded(m.fact_standings, m.fact_team_matches)


def comparable_seasons(spark, root):
    m = _model(spark, root)
    return Q.comparable_seasons(m.fact_standings, m.stg_standings)


def reconcile_standings(spark, root):
    m = _model(spark, root)
    return Q.reconcile_standings(m.fact_standings, m.fact_team_matches, m.stg_standings)


DEFAULT_NOW = "2026-11-22 06:00:00"


def source_freshness(spark, root, now: str = DEFAULT_NOW):
    return Q.source_freshness(read_table(spark, root, "load_runs"), now)


# ----- serving --------------------------------------------------------------

DEFAULT_AS_OF = "2026-11-01"


def match_details(spark, root):
    m = _model(spark, root)
    return V.match_details(m.fact_matches, m.dim_competitions, m.dim_seasons, m.dim_teams)


def team_measures(spark, root):
    return V.team_measures(_model(spark, root).league_results)


def team_form(spark, root, n: int = 5):
    return V.team_form(_model(spark, root).league_results, n)


def match_measures(spark, root):
    return V.match_measures(_model(spark, root).fact_matches)


def standings_as_of(spark, root, as_of: str = DEFAULT_AS_OF):
    return V.standings_as_of(_model(spark, root).fact_standings, as_of)


def latest_snapshot(spark, root):
    m = _model(spark, root)
    return V.latest_snapshot(m.fact_standings, m.stg_standings)


def recent_runs(spark, root, n: int = 5):
    return V.recent_runs(read_table(spark, root, "load_runs"), n)


def table_counts(spark, root):
    """Row counts of the stored raw tables, the run log and the seven marts."""
    m = _model(spark, root)
    tables = {"raw_teams": m.raw_teams, "raw_matches": m.raw_matches, "raw_standings": m.raw_standings,
              "load_runs": read_table(spark, root, "load_runs"), **m.marts()}
    return Q.table_counts(tables)


# ----- ingestion ------------------------------------------------------------



def _landed(spark, root):
    session.prepare(spark)
    return landed_responses(read_table(spark, root, "responses"))


def _batch_time() -> F.Column:
    """The batch stamp of a landed response: its drop date at 04:00."""
    return F.to_timestamp_ntz(F.concat(F.col("drop_date").cast("string"), F.lit(" 04:00:00")))


def validate_teams(spark, root):
    return I.validate(_landed(spark, root), "teams")


def validate_matches(spark, root):
    return I.validate(_landed(spark, root), "matches")


def validate_standings(spark, root):
    return I.validate(_landed(spark, root), "standings")


def _valid_known(spark, root, endpoint, responses=None):
    """The valid responses of an endpoint, with their bodies parsed once."""
    responses = responses if responses is not None else _landed(spark, root)
    return L.loadable(responses.where(F.col("endpoint") == endpoint), read_table(spark, root, "competitions"), allow_null_ids=True)


def explode_teams(spark, root, loaded_at=None):
    v = _valid_known(spark, root, "teams")
    return I.explode_teams(v, loaded_at if loaded_at is not None else _batch_time())


def explode_matches(spark, root, loaded_at=None):
    v = _valid_known(spark, root, "matches")
    return I.explode_matches(v, loaded_at if loaded_at is not None else _batch_time())


def explode_standings(spark, root, loaded_at=None):
    v = _valid_known(spark, root, "standings")
    return I.explode_standings(v, loaded_at if loaded_at is not None else _batch_time())


def _requested(spark, root, codes):
    """The requested competition codes as a table; unknown ones are an error."""
    comps = read_table(spark, root, "competitions")
    if codes is None:
        wanted = comps.select("competition_code")
        codes_list = None
    else:
        codes_list = [c.strip().upper() for c in codes]
        wanted = spark.createDataFrame([(c,) for c in codes_list], "competition_code string")
    unknown = wanted.join(comps, "competition_code", "left_anti").collect()
    if unknown:
        raise ValueError(f"unknown competition codes: {sorted(r[0] for r in unknown)}")
    return wanted


def select_scope(spark, root, codes=None, endpoints=("teams", "matches", "standings"), season=None):
    wanted = _requested(spark, root, codes)
    landed = _landed(spark, root)
    season_match = F.col("season_year").isNull() if season is None else (F.col("season_year") == season)
    scoped = landed.where(F.col("endpoint").isin(*endpoints) & season_match)
    scoped = scoped.join(wanted, "competition_code", "left_semi")
    return scoped.select("path", "drop_date", "competition_code", "endpoint", "season_year")


def canonical_payload(spark, root):
    return MG.canonical_payloads(read_table(spark, root, "raw_matches"), read_table(spark, root, "raw_teams"))


def _batch(spark, root, drop):
    landed = _landed(spark, root)
    if drop is None:
        drop = landed.agg(F.min("drop_date")).collect()[0][0]
    return landed.where(F.col("drop_date") == F.lit(drop).cast("date")), drop


def _incoming_matches(spark, root, drop):
    batch, drop = _batch(spark, root, drop)
    rows = I.explode_matches(_valid_known(spark, root, "matches", batch), L.batch_loaded_at(_as_date(drop)))
    return rows


def _as_date(d):
    import datetime as _dt
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def changed_rows(spark, root, drop=None):
    incoming = MG.latest_incoming(_incoming_matches(spark, root, drop), "match")
    return MG.changed_rows(read_table(spark, root, "raw_matches"), incoming, "match").select("match_id", "change")


def stale_matches(spark, root, drop=None):
    return MG.stale_matches(read_table(spark, root, "raw_matches"), _incoming_matches(spark, root, drop))


def guard_deletes(spark, root, drop=None, limit: int = MG.DELETE_LIMIT):
    batch, drop = _batch(spark, root, drop)
    ok = _valid_known(spark, root, "matches", batch)
    rows = I.explode_matches(ok, L.batch_loaded_at(_as_date(drop)))
    stale = MG.stale_matches(read_table(spark, root, "raw_matches"), rows)
    return MG.guard_deletes(ok, stale, limit)


def upsert_changed(spark, root, drop=None):
    incoming = MG.latest_incoming(_incoming_matches(spark, root, drop), "match")
    stored = read_table(spark, root, "raw_matches")
    changed = MG.changed_rows(stored, incoming, "match")
    return MG.upsert(stored, changed, "match")


def load_batch(spark, root, drop=None):
    batch, drop = _batch(spark, root, drop)
    failures = L.batch_failures(batch, read_table(spark, root, "competitions"),
                                read_table(spark, root, "raw_matches"), L.batch_loaded_at(_as_date(drop)))
    return failures.select("path", "endpoint", "problem").dropDuplicates(["path"])


def nightly_load(spark, root):
    return P.loaded(spark, root).runs()


def record_run(spark, root):
    w = P.loaded(spark, root)
    _ = w.results
    return w.store.table("load_runs").select(
        "run_id", "started_at", "status", "endpoints_loaded", "rows_received", "rows_changed", "rows_deleted",
        "failures")


def load_runs_after_nightly(spark, root):
    """The whole run log after the nightly load, earlier entries included."""
    w = P.loaded(spark, root)
    _ = w.results
    return w.store.table("load_runs")


def load_report(spark, root):
    """What each landed response brought to the nightly load, or why it failed."""
    w = P.loaded(spark, root)
    _ = w.results
    return w.store.table("reports")


def raw_layer_after_nightly(spark, root):
    """Every stored team, match and league-table line after the nightly load."""
    w = P.loaded(spark, root)
    _ = w.results
    columns = ["match_id", "team_id", "competition_code", "season_id", "matchday", "standing_type", "stage", "group_name",
               "payload", "_source_file", "_loaded_at"]
    tables = [w.store.table(n).withColumn("table_name", F.lit(n)) for n in RAW_TABLES]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True).select("table_name", *columns)


def match_history(spark, root):
    """Every version of each match that was ever stored, with the time it held."""
    w = P.loaded(spark, root)
    _ = w.results
    return H.match_history(w.given("raw_matches"), w.store.table("changes"))


def season_ledger(spark, root):
    """How each season's stored matches stood before the nightly load and after every batch that changed them."""
    w = P.loaded(spark, root)
    _ = w.results
    return w.store.table("seasons")


def payload_fields(spark, root):
    """Every field in the stored payloads, with its types, how many rows hold it and when it was seen."""
    session.prepare(spark)
    rows = [read_table(spark, root, n).select(F.lit(n).alias("table_name"), "payload", "_loaded_at") for n in RAW_TABLES]
    return inventory.payload_fields(rows[0].unionByName(rows[1]).unionByName(rows[2]), by=("table_name",))


def scoped_load(spark, root, codes=None, endpoints=("teams", "matches", "standings"), seasons=None, refresh=False):
    """Loads the requested competitions, endpoints and seasons, with one logged run per drop folder and season.

    ``seasons`` lists start years, with None for the running season; by default all are loaded.
    """
    wanted = _requested(spark, root, codes)
    w = P.LoadedWarehouse(spark, root)
    scope = w.responses.where(F.col("endpoint").isin(*endpoints)).join(wanted, "competition_code", "left_semi")
    if seasons is not None:
        years = F.col("season_year").isin(*[y for y in seasons if y is not None])
        scope = scope.where(years | F.col("season_year").isNull() if None in seasons else years)
    runs = L.scoped_load(w.store, scope.select(*w.responses.columns), w.competitions, refresh)
    return spark.createDataFrame(
        [(r.drop_date, r.batch.season, refresh, r.status, r.endpoints_loaded, r.rows_received, r.rows_changed, r.rows_deleted, r.failures) for r in runs],
        "drop_date date, season int, refresh boolean, status string, endpoints_loaded int, rows_received int, rows_changed int, rows_deleted int, failures string")


def nightly_run(spark, root):
    """Every night over a lasting store that begins as the given tables: load, build, check, and save only what passed."""
    w = P.LoadedWarehouse(spark, root)
    return N.run_nights(w.store, w.responses, w.competitions)


def bootstrap_load(spark, root):
    w = P.loaded(spark, root, bootstrap=True)
    _ = w.results
    return P.table_counts(w.store)


# ----- incremental standings -------------------------------------------------



def _stored_and_new(spark, root):
    w = P.loaded(spark, root)
    stored = w.stored_standings
    new_tm = w.after.fact_team_matches
    return w, stored, new_tm


def seasons_past_watermark(spark, root):
    _, stored, tm = _stored_and_new(spark, root)
    return R.seasons_past_watermark(tm, stored)


def result_count_drift(spark, root):
    _, stored, tm = _stored_and_new(spark, root)
    return R.result_count_drift(tm, stored)


def changed_seasons(spark, root):
    w, stored, tm = _stored_and_new(spark, root)
    return R.changed_seasons(tm, stored, w.deleted_seasons())


def restrict_to_seasons(spark, root):
    w, stored, tm = _stored_and_new(spark, root)
    seasons = R.changed_seasons(tm, stored, w.deleted_seasons())
    return R.restrict_to_seasons(tm, seasons).select(
        "match_id", "is_home", "team_id", "competition_code", "season_id", "_loaded_at")


def replace_seasons(spark, root):
    w, stored, tm = _stored_and_new(spark, root)
    seasons = R.changed_seasons(tm, stored, w.deleted_seasons()).checkpoint(eager=True)
    rebuilt = S.fact_standings(R.restrict_to_seasons(tm, seasons))
    return R.replace_seasons(stored, rebuilt, seasons).select(
        "competition_code", "season_id", "team_id", "matchday", "as_of_date", "played", "points", "position",
        "_loaded_at")


def refresh_standings(spark, root, full: bool = False):
    """Stores the league table over the given tables, loads every landed
    batch, then refreshes the stored table incrementally."""
    w, stored, tm = _stored_and_new(spark, root)
    table = R.StandingsTable(spark, session.scratch_path(spark, "fact-standings"))
    table.write_full(stored)
    return table.refresh(tm, w.deleted_seasons(), full=full)


def refresh_matches(spark, root):
    """Stores the match fact over the given tables, loads every landed batch,
    then rewrites the seasons that the load's ledger names."""
    w = P.loaded(spark, root)
    _ = w.results
    table = R.MatchesTable(spark, session.scratch_path(spark, "fact-matches"))
    table.write_full(w.before.fact_matches)
    return table.refresh(w.store.table("raw_matches", physical=True), w.store.table("seasons").where("drop_date is not null"))


# ----- publishing and restarts -------------------------------------------------



def export_marts(spark, root, out: str | None = None):
    """Publishes the seven marts under ``out`` (a new folder by default)."""
    out = out or session.scratch_path(spark, "published-marts")
    return PB.export_marts(spark, _model(spark, root).marts(), out)


def mart_changes(spark, root, out: str | None = None):
    """Which mart rows the nightly load added, changed or removed; the rows themselves go to ``out`` (a new folder by default)."""
    return PB.mart_changes(spark, *P.loaded(spark, root).marts(), out or session.scratch_path(spark, "mart-changes"))


def build_marts(spark, root, out: str | None = None):
    """Builds, checks and publishes the marts; the freshness grade is advisory."""
    out = out or session.scratch_path(spark, "published-marts")
    return PB.build_marts(spark, _model(spark, root), out, source_freshness(spark, root))


def rerun_load_after_stop(spark, root, stop_drop=None, tables_written: int = 2):
    """Stops a load after ``tables_written`` raw tables of one batch, restarts
    it, and compares the final raw state with an unbroken load."""
    unbroken = P.loaded(spark, root)
    results = unbroken.results
    if stop_drop is None:
        accepted = [r.drop_date for r in results if r.status == "success"]
        stop_drop = accepted[len(accepted) // 2] if accepted else None
    broken = RawStore(spark, session.scratch_path(spark, "raw-store-restart"))
    broken.seed({n: unbroken.given(n) for n in RAW_TABLES}, unbroken.given("load_runs"))
    try:
        L.nightly_load(spark, broken, unbroken.responses, unbroken.competitions,
                       stop_at=(stop_drop, tables_written) if stop_drop is not None else None)
    except L.StopLoad:
        L.nightly_load(spark, broken, unbroken.responses, unbroken.competitions)
    frames = []
    for name in RAW_TABLES:
        a, b = unbroken.store.table(name), broken.table(name)
        n = a.agg(F.count(F.lit(1)).alias("n_rows"))
        d = (a.exceptAll(b).unionByName(b.exceptAll(a))).agg(F.count(F.lit(1)).alias("n_differences"))
        frames.append(n.crossJoin(d).select(F.lit(name).alias("table_name"), "n_rows", "n_differences"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
