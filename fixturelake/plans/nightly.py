"""The whole night over a lasting store: load, build, check, and keep the result only if all went well.

The loaded tables, the run log and the marts of a night are written beside
the ones in use and take their place in one step after the last check.  A night
that fails leaves the store as it was, so the next one starts from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fixturelake import schemas
from fixturelake.model import Model
from fixturelake.operators import quality
from fixturelake.plans import load, publish
from fixturelake.plans.store import RAW_TABLES, RawStore, State

NIGHT_SCHEMA = "drop_date date, freshness string, load_status string, failed_checks int, saved boolean"


@dataclass(frozen=True)
class Night:
    drop_date: dt.date
    freshness: str
    load_status: str
    failed_checks: int | None
    saved: bool


def run_night(store: RawStore, prepared: load.PreparedLanding, competitions: DataFrame, drop_date: dt.date) -> Night:
    """Runs one drop date over the last saved state; without a store, from nothing."""
    spark, before = store.spark, store.state()
    age = quality.source_freshness(store.table("load_runs", state=before), str(load.batch_loaded_at(drop_date))).first()
    after, (result,) = load.apply_batches(store, before, prepared, [load.Batch(drop_date)])
    if result.status == "failed":
        return Night(drop_date, age["state"], "failed", None, False)
    model = Model(spark, *[store.table(n, state=after) for n in RAW_TABLES], competitions)
    after = with_marts(store, after, model.marts())
    marts = {n: store.table(n, state=after) for n in schemas.MART_NAMES}
    failed = sum(n > 0 for n in publish.violations(spark, model, marts).values())
    if not failed:
        store.commit(after)
    return Night(drop_date, age["state"], "success", failed, not failed)


def with_marts(store: RawStore, state: State, marts: dict[str, DataFrame]) -> State:
    """The state with these marts in place of the ones published before."""
    for name, rows in marts.items():
        state = store.append(replace(state, logs={**state.logs, name: []}), name, rows)
    return state


def run_nights(store: RawStore, responses: DataFrame, competitions: DataFrame) -> DataFrame:
    """Runs every drop date in order; one process for all gives the same as one for each."""
    prepared = load.PreparedLanding(responses, competitions)
    nights = [run_night(store, prepared, competitions, d) for d in prepared.drops()]
    return store.spark.createDataFrame([(n.drop_date, n.freshness, n.load_status, n.failed_checks, n.saved) for n in nights], NIGHT_SCHEMA)
