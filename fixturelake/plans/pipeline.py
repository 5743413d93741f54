"""End-to-end runs over a folder of stored tables and landed responses.

``LoadedWarehouse`` copies the stored raw tables into a fresh raw store
under the shared checkpoint folder and applies every landed batch with the
nightly load.  Jobs that need the state after the load share one instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake import session
from fixturelake.model import Model
from fixturelake.plans import load
from fixturelake.plans.store import RAW_TABLES, RawStore
from fixturelake.sources.landing import landed_responses
from fixturelake.sources.tables import read_table


class LoadedWarehouse:
    def __init__(self, spark: SparkSession, root: str, bootstrap: bool = False):
        self.spark = session.prepare(spark)
        self.root = root
        self.bootstrap = bootstrap

    @cached_property
    def competitions(self) -> DataFrame:
        return read_table(self.spark, self.root, "competitions")

    @cached_property
    def responses(self) -> DataFrame:
        return landed_responses(read_table(self.spark, self.root, "responses"))

    def given(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def store(self) -> RawStore:
        store = RawStore(self.spark, session.scratch_path(self.spark, "raw-store"))
        if self.bootstrap:
            return store.seed({})
        return store.seed({n: self.given(n) for n in RAW_TABLES}, self.given("load_runs"))

    @cached_property
    def results(self) -> list[load.BatchResult]:
        return load.nightly_load(self.spark, self.store, self.responses, self.competitions)

    @cached_property
    def after(self) -> Model:
        """The modelled layers over the raw tables after every batch."""
        _ = self.results
        s = self.store
        return Model(self.spark, s.table("raw_teams"), s.table("raw_matches"), s.table("raw_standings"),
                     self.competitions)

    @cached_property
    def before(self) -> Model:
        """The modelled layers over the raw tables as given."""
        return Model.from_root(self.spark, self.root)

    @cached_property
    def stored_standings(self) -> DataFrame:
        """The league table over the raw tables as given, stored as a refresh finds it."""
        return session.saved(self.before.fact_standings, "stored-standings")

    def marts(self) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """The seven marts before and after the load, with the league tables stored."""
        new = session.saved(self.after.fact_standings, "new-standings")
        return {**self.before.marts(), "fact_standings": self.stored_standings}, {**self.after.marts(), "fact_standings": new}

    def deleted_seasons(self) -> DataFrame:
        """(competition_code, season_id) of stored matches the load deleted."""
        _ = self.results
        return self.store.table("changes").where("change = 'deleted'").select("competition_code", "season_id").distinct()

    def runs(self) -> DataFrame:
        return load.results_frame(self.spark, self.results)


_LOADED: dict[tuple, LoadedWarehouse] = {}


def loaded(spark: SparkSession, root: str, bootstrap: bool = False) -> LoadedWarehouse:
    """One loaded warehouse per (application, root), reused across jobs of a process."""
    key = (spark.sparkContext.applicationId, root, bootstrap)
    if key not in _LOADED:
        _LOADED[key] = LoadedWarehouse(spark, root, bootstrap)
    return _LOADED[key]


def table_counts(store: RawStore) -> DataFrame:
    frames = [store.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
              for n in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
