"""The nightly load: gate each landed batch, then upsert changes only.

A batch is one drop folder.  Every response of the batch is checked:
unknown competition code, the endpoint's validation rules, null ids, and
the delete guard.  If any fails, nothing is written and the run log gets a
failed row listing every failure.  Otherwise the teams, matches and
standings upserts and the stale-match deletes are applied together, by
rewriting only the competition partitions they touch.

Changes are written to a log before they are merged, so they are never
recomputed against the state they replace, and each keeps the response it came
from.  Tables, run log and logs of a batch are committed in one step.  Batches
count in drop-date order, each judged on the state the previous accepted batch
left.  Those that are pending at the same time are worked out together, so the
stored tables are read and written once, however many there are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake import schemas, session
from fixturelake.operators import history, ingest, merge
from fixturelake.plans.store import RAW_TABLES, RUN_ID_PREFIX, RawStore, State

ENTITY_OF_TABLE = {"raw_teams": "team", "raw_matches": "match", "raw_standings": "standing"}
FAILURE_COLUMNS = ["path", "competition_code", "endpoint", "problem"]
RUNNING_SEASON = 10_000  # sorts after every four-digit year


def batch_loaded_at(drop_date: dt.date) -> dt.datetime:
    """A batch is stamped with its drop date at 04:00."""
    return dt.datetime.combine(drop_date, dt.time(4, 0))


def _by_endpoint(make) -> F.Column:
    col = F.lit(None)
    for ep in ("teams", "matches", "standings"):
        col = F.when(F.col("endpoint") == ep, make(ep)).otherwise(col)
    return col


def precheck(responses: DataFrame, competitions: DataFrame) -> DataFrame:
    """Responses with the first problem each has, before the delete guard.

    ``problem`` is NULL for responses that may be loaded.
    """
    codes = competitions.select("competition_code").distinct().withColumn("_known", F.lit(True))
    p = ingest.parsed(responses.join(F.broadcast(codes), "competition_code", "left"))
    problem = (F.when(F.col("_known").isNull(), "unknown_code")
               .otherwise(F.coalesce(_by_endpoint(ingest.problem_column),
                                     F.when(_by_endpoint(ingest.null_id_column), "null_id"))))
    return p.select(*[c for c in responses.columns], problem.alias("problem"))


def parsed_and_checked(responses: DataFrame, competitions: DataFrame) -> DataFrame:
    """``precheck`` with the parsed bodies ``_v`` in place of the text.

    Checkpointed, because Spark would otherwise parse a body again for every filter on what was found in it.
    """
    return precheck(ingest.parsed(responses).drop("body"), competitions).checkpoint(eager=True)


def loadable(responses: DataFrame, competitions: DataFrame, allow_null_ids: bool = False) -> DataFrame:
    """Responses of known codes that pass validation.

    Responses with an ``"id": null`` element fail a load; ``allow_null_ids``
    keeps them, as validation alone does.  The parsed bodies are kept in ``_v``.
    """
    checked = parsed_and_checked(responses, competitions)
    ok = F.col("problem").isNull()
    if allow_null_ids:
        ok = ok | (F.col("problem") == "null_id")
    return checked.where(ok).drop("problem")


def batch_failures(responses: DataFrame, competitions: DataFrame, stored_matches: DataFrame,
                   loaded_at, limit: int = merge.DELETE_LIMIT) -> DataFrame:
    """Every failing response of a batch, with the first problem it has."""
    checked = parsed_and_checked(responses, competitions)
    first = checked.where(F.col("problem").isNotNull()).select(*FAILURE_COLUMNS)
    ok = checked.where(F.col("problem").isNull()).drop("problem")
    # several joins need the ids that are listed, so they are unfolded once
    listed = session.saved(ingest.explode_matches(ok, loaded_at).select("path", "match_id", "competition_code", "season_id"), "listed-matches")
    stale = merge.stale_matches(stored_matches, listed)
    guard = merge.guard_deletes(ok.where(F.col("endpoint") == "matches"), stale, limit)
    refused = guard.where("refused").select("path", "competition_code", F.lit("matches").alias("endpoint"),
                                            F.lit("too_many_deletes").alias("problem"))
    return first.unionByName(refused)


def failure_text(failures: list) -> str | None:
    """Sorted, newline-joined ``CODE/endpoint: problem`` lines, or None."""
    if not failures:
        return None
    return "\n".join(sorted(f"{r['competition_code']}/{r['endpoint']}: {r['problem']}" for r in failures))


@dataclass(frozen=True)
class Batch:
    """The responses that one run loads: a drop folder, or one season of it.

    ``season`` is a year, or None for the running season; without
    ``by_season`` all seasons of the folder belong to the batch.
    """

    drop_date: dt.date
    by_season: bool = False
    season: int | None = None
    refresh: bool = False

    @staticmethod
    def order_column(by_season: bool) -> F.Column:
        """The ``order`` of the batch that a landed row belongs to."""
        year = F.coalesce("season_year", F.lit(RUNNING_SEASON)) if by_season else F.lit(0)
        return F.unix_date("drop_date").cast("bigint") * (RUNNING_SEASON + 1) + year

    @property
    def order(self) -> int:
        """A number by which batches are applied: by drop date, then past seasons before the running one."""
        year = (RUNNING_SEASON if self.season is None else self.season) if self.by_season else 0
        return (self.drop_date - dt.date(1970, 1, 1)).days * (RUNNING_SEASON + 1) + year

    @property
    def run_id(self) -> str:
        return f"{RUN_ID_PREFIX}{self.drop_date.isoformat()}" + (f"-{self.season or 'running'}" if self.by_season else "")


@dataclass
class BatchResult:
    batch: Batch
    run_id: str
    status: str
    endpoints_loaded: int = 0
    rows_received: int = 0
    rows_changed: int = 0
    rows_deleted: int = 0
    failures: str | None = None

    @property
    def drop_date(self) -> dt.date:
        return self.batch.drop_date

    def run_row(self) -> tuple:
        started = batch_loaded_at(self.drop_date)
        return (self.run_id, started, started, self.status, self.batch.season, self.batch.refresh, self.endpoints_loaded,
                self.rows_received, self.rows_changed, self.rows_deleted, self.failures)


class StopLoad(Exception):
    """Raised by the ``stop_after`` hook to simulate a load cut off mid-batch."""


class PreparedLanding:
    """Landed responses checked and flattened once for every batch.

    Validation does not depend on stored state, so every body is parsed once,
    then checked and exploded, and the rows are kept as Parquet under the shared
    checkpoint folder: batches read only the columns and days that they need.
    Only the delete guard depends on state.
    """

    def __init__(self, responses: DataFrame, competitions: DataFrame):
        self.spark, self.root = responses.sparkSession, session.scratch_path(responses.sparkSession, "prepared-landing")
        stamp = F.to_timestamp_ntz(F.concat(F.col("drop_date").cast("string"), F.lit(" 04:00:00")))
        parsed = parsed_and_checked(responses, competitions).withColumn("_stamp", stamp)
        self.checked = self._kept("checked", parsed.drop("_v"))
        ok, of = parsed.where(F.col("problem").isNull()), self.checked.select("path", "drop_date", "season_year")
        st = F.col("_stamp")
        flat = {"teams": ingest.explode_teams, "matches": ingest.explode_matches, "standings": ingest.standings_lines}
        teams, matches, lines = session.at_once(*[partial(self._kept, name, rows(ok, st).join(F.broadcast(of), "path")) for name, rows in flat.items()])
        self.rows = {"raw_teams": teams, "raw_matches": matches, "raw_standings": lines.where("_keep").drop("_keep")}
        self.skipped = lines.where("not _keep")

    def _kept(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")

    def drops(self) -> list[dt.date]:
        return drop_dates(self.checked)

    def batches_by_season(self, refresh: bool = False) -> list[Batch]:
        """One batch per drop date and season year, the running season last."""
        found = self.checked.select("drop_date", "season_year").where("drop_date is not null").distinct().collect()
        return [Batch(d, True, y, refresh) for d, y in sorted(found, key=lambda r: (r[0], r[1] is None, r[1] or 0))]


def refused_responses(stored: DataFrame, listed: DataFrame, accepted: list[int], limit: int) -> DataFrame:
    """(path, batch) of the matches responses that would delete more than ``limit`` matches, if the ``accepted`` batches are those stored."""
    covered = merge.covered_seasons(listed)
    alive = merge.match_spans(stored, listed.where(F.col("batch").isin(accepted)), covered.where(F.col("batch").isin(accepted)))
    left_out = (alive.join(covered, ["competition_code", "season_id"])
                .where((F.col("since") < F.col("batch")) & (F.col("until").isNull() | (F.col("batch") <= F.col("until"))))
                .join(listed.select("path", "match_id"), ["path", "match_id"], "left_anti"))
    return left_out.groupBy("path", "batch").agg(F.count("*").alias("n")).where(F.col("n") > limit).select("path", "batch")


def change_set(stored: dict[str, DataFrame], exploded: dict[str, DataFrame]) -> DataFrame:
    """Every change that accepted batches make to the three raw tables, in one frame.

    ``exploded`` are the rows of those batches, with their ``batch``.  Each row
    is compared with the one its key had before, in the order of the batches.  A
    match that is stale for several responses is deleted by the last of them.
    """
    frames = []
    for name in RAW_TABLES:
        entity = ENTITY_OF_TABLE[name]
        removed = None
        if name == "raw_matches":
            listed = exploded[name].where("match_id is not null")
            removed = merge.removed_matches(stored[name], listed, merge.covered_seasons(exploded[name]))
        frames.append(merge.changes_in_order(stored[name], exploded[name], entity, removed).withColumn("table_name", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*schemas.struct(schemas.CHANGES).fieldNames())


def response_report(checked: DataFrame, refused: DataFrame, accepted: list[int], prepared: PreparedLanding, changes: DataFrame) -> DataFrame:
    """One row per response: what it brought, or why it failed.  Those of failed batches brought nothing."""
    base = checked.select("batch", "path", "drop_date", "competition_code", "endpoint", "problem").dropDuplicates(["path"])
    base = base.join(refused.select("path", F.lit("too_many_deletes").alias("_refused")), "path", "left")
    tagged = prepared.skipped.select("path", F.lit("skipped").alias("what"))
    for rows in prepared.rows.values():
        tagged = tagged.unionAll(rows.select("path", F.lit("received")))
    tagged = tagged.unionAll(changes.select("path", F.when(F.col("change") == "deleted", "deleted").otherwise("changed")))
    what = ("received", "skipped", "changed", "deleted")
    base = base.join(tagged.groupBy("path").agg(*[F.count_if(F.col("what") == c).alias(c) for c in what]), "path", "left")
    stored = F.col("batch").isin(accepted)
    return base.select("batch", "path", "drop_date", "competition_code", "endpoint", F.when(stored, "success").otherwise("failed").alias("status"),
                       F.coalesce("problem", "_refused").alias("problem"), *[F.when(stored, F.coalesce(c, F.lit(0))).otherwise(0).cast("int").alias(c) for c in what])


def apply_batches(store: RawStore, state: State, prepared: PreparedLanding, batches: list[Batch],
                  limit: int = merge.DELETE_LIMIT, stop_after: int | None = None) -> tuple[State, list[BatchResult]]:
    """The state after the given batches, not yet committed, and the run-log figures of each.

    The outcome is that of applying one batch after the other, but all are
    compared in the same few passes, and a raw table is written once.  A failed
    batch changes no raw table; its run-log row and report are kept.
    ``stop_after`` (tests only) stops after that many raw tables are written.
    """
    if not batches:
        return state, []
    spark, order = store.spark, [b.order for b in batches]
    first, last = min(b.drop_date for b in batches), max(b.drop_date for b in batches)

    def chosen(df: DataFrame) -> DataFrame:
        df = df.where(F.col("drop_date").between(F.lit(first), F.lit(last))).withColumn("batch", Batch.order_column(batches[0].by_season))
        return df.where(F.col("batch").isin(order))

    checked, exploded = chosen(prepared.checked), {k: chosen(v) for k, v in prepared.rows.items()}
    stored = {name: store.table(name, physical=True, state=state) for name in RAW_TABLES}
    problems = checked.where(F.col("problem").isNotNull()).select("batch", *FAILURE_COLUMNS).collect()
    sound = [n for n in order if n not in {r.batch for r in problems}]
    # Whether a batch is refused depends on which earlier ones were accepted.  Each pass
    # settles at least one more batch, and a pass that changes nothing has settled all.
    listed = exploded["raw_matches"].select("batch", "path", "position", "match_id", "competition_code", "season_id")
    refused, accepted, before = None, sound, None
    while accepted != before:
        found = refused_responses(stored["raw_matches"], listed, accepted, limit).collect()
        before, accepted = accepted, [n for n in sound if n not in {r.batch for r in found}]
    refused = spark.createDataFrame(found, "path string, batch bigint")
    problems += refused.join(checked.drop("batch", "problem"), "path").select(
        "batch", "path", "competition_code", F.lit("matches").alias("endpoint"), F.lit("too_many_deletes").alias("problem")).collect() if found else []

    changes = store.log("changes", [])
    if accepted:
        state = store.append(state, "changes", change_set(stored, {k: v.where(F.col("batch").isin(accepted)) for k, v in exploded.items()}))
        changes = store.log("changes", state.logs["changes"][-1:])
    touched = {r.table_name for r in changes.select("table_name").distinct().collect()}

    def reported() -> tuple[State, dict]:
        report = response_report(checked, refused, accepted, prepared, changes).checkpoint(eager=True)
        counts = report.groupBy("batch").agg(F.count("*").alias("responses"), *[F.sum(c).alias(c) for c in ("received", "changed", "deleted")])
        return store.append(state, "reports", report), {r.batch: r for r in counts.collect()}

    # the tables and logs that follow from the changes don't depend on each other
    merges = {name: partial(_merge_changes, store, state, name, stored[name], changes.where(F.col("table_name") == name))
              for name in RAW_TABLES[:stop_after] if name in touched}
    if stop_after is not None and stop_after < len(RAW_TABLES):
        session.at_once(*merges.values())
        raise StopLoad(f"stopped after {stop_after} tables of {last.isoformat()}")
    ledger = [lambda: store.append(state, "seasons", history.seasons_after(changes, stored["raw_matches"]))] if "raw_matches" in touched else []
    (with_report, figures), *written = session.at_once(reported, *merges.values(), *ledger)
    state = replace(state, tables={**state.tables, **{name: s.tables[name] for name, s in zip(merges, written)}},
                    logs={**state.logs, "reports": with_report.logs["reports"], **({"seasons": written[-1].logs["seasons"]} if ledger else {})})

    repeats = store.table("load_runs", state=state).agg(*[F.count_if(F.col("run_id").startswith(b.run_id)) for b in batches]).first()
    results = []
    for b, again in zip(batches, repeats):
        run_id = b.run_id + (f"-again{again}" if again else "")
        if b.order in accepted:
            r = figures[b.order]
            results.append(BatchResult(b, run_id, "success", r.responses, r.received, r.changed, r.deleted))
        else:
            results.append(BatchResult(b, run_id, "failed", failures=failure_text([r for r in problems if r.batch == b.order])))
    state = replace(state, applied=sorted({*state.applied, *[b.drop_date.isoformat() for b in batches]}))
    return store.append(state, "load_runs", spark.createDataFrame([r.run_row() for r in results], schemas.struct(schemas.LOAD_RUNS))), results


def _merge_changes(store: RawStore, state: State, name: str, stored: DataFrame, changes: DataFrame) -> State:
    """The state with one table's changes merged into the competitions that they touch."""
    entity = ENTITY_OF_TABLE[name]
    last = changes.where("is_last")
    new = last.where("change <> 'deleted'").withColumn("_season_id", F.col("season_id"))
    new = new.select(*merge.STORED_COLUMNS[entity], *(["_season_id"] if name == "raw_matches" else []))
    deleted = last.where("change = 'deleted'") if name == "raw_matches" else None
    codes = changes.select("competition_code").union(changes.where("change <> 'new'").select("old_competition_code")).distinct()
    part = stored.join(codes, "competition_code", "left_semi")
    return store.put(state, name, merge.upsert(part, new, entity, deleted), codes)


NIGHTLY_SCHEMA = ("drop_date date, run_id string, started_at timestamp_ntz, status string, "
                  "endpoints_loaded int, rows_received int, rows_changed int, rows_deleted int, failures string")


def drop_dates(responses: DataFrame) -> list[dt.date]:
    """The distinct drop dates of the landed responses, in order (one per night)."""
    return [r[0] for r in responses.select("drop_date").distinct().orderBy("drop_date").collect()
            if r[0] is not None]


def nightly_load(spark: SparkSession, store: RawStore, responses: DataFrame, competitions: DataFrame,
                 limit: int = merge.DELETE_LIMIT, resume: bool = True, stop_at=None) -> list[BatchResult]:
    """Applies every landed batch in drop-date order; all that are pending are committed together, with their run-log rows.

    ``responses`` has the ``read_responses`` columns.  With ``resume``,
    batches that the stored state has seen are skipped, so a restarted load goes
    on from the batch it was stopped in.  ``stop_at`` = (drop_date, n_tables)
    cuts a load off mid-batch (used to test restarts).
    """
    done = store.loaded_drops() if resume else set()
    pending = responses
    if done:
        pending = responses.where(~F.col("drop_date").cast("string").isin(*sorted(done)))
    prepared = PreparedLanding(pending, competitions)
    drops, results = prepared.drops(), []
    if stop_at is not None and stop_at[0] in drops:
        at = drops.index(stop_at[0])
        parts = [(drops[:at], None), (drops[at:at + 1], stop_at[1]), (drops[at + 1:], None)]
    else:
        parts = [(drops, None)]
    for part, stop in parts:
        if part:
            state, found = apply_batches(store, store.state(), prepared, [Batch(d) for d in part], limit, stop)
            store.commit(state)
            results += found
    return results


def scoped_load(store: RawStore, responses: DataFrame, competitions: DataFrame, refresh: bool = False,
                limit: int = merge.DELETE_LIMIT) -> list[BatchResult]:
    """Applies each season of each drop folder as a run of its own, so a bad response fails only its season.

    ``responses`` are those in scope.  Past seasons go first, the running season last.
    """
    prepared = PreparedLanding(responses, competitions)
    state, results = apply_batches(store, store.state(), prepared, prepared.batches_by_season(refresh), limit)
    if results:
        store.commit(state)
    return results


def results_frame(spark: SparkSession, results: list[BatchResult]) -> DataFrame:
    rows = [(r.drop_date, r.run_id, batch_loaded_at(r.drop_date), r.status, r.endpoints_loaded, r.rows_received,
             r.rows_changed, r.rows_deleted, r.failures) for r in results]
    return spark.createDataFrame(rows, NIGHTLY_SCHEMA)
