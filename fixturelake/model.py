"""The modelled layers over one set of raw tables, built lazily on demand.

``Model`` wires the operators together the way the warehouse does: raw ->
staging -> intermediate -> marts -> standings.  Each layer is built once per
instance, so composite jobs reuse one plan per layer.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fixturelake import session
from fixturelake.operators import intermediate, marts, staging, standings
from fixturelake.sources.tables import read_table


class Model:
    def __init__(self, spark: SparkSession, raw_teams: DataFrame, raw_matches: DataFrame,
                 raw_standings: DataFrame, competitions: DataFrame, materialize: bool = True):
        self.spark = session.prepare(spark)
        self.materialize = materialize
        self.raw_teams = raw_teams
        self.raw_matches = raw_matches
        self.raw_standings = raw_standings
        self.competitions = competitions

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, materialize: bool = True) -> "Model":
        return cls(spark, read_table(spark, root, "raw_teams"), read_table(spark, root, "raw_matches"),
                   read_table(spark, root, "raw_standings"), read_table(spark, root, "competitions"),
                   materialize)

    # staging
    @cached_property
    def stg_matches(self) -> DataFrame:
        """Typed matches.  With ``materialize`` the parsed layer is saved
        once, so the marts and checks built on it never re-parse the JSON."""
        stg = staging.stg_matches(self.raw_matches)
        return session.saved(stg, "typed-matches") if self.materialize else stg

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.raw_teams)

    @cached_property
    def stg_standings(self) -> DataFrame:
        return staging.stg_standings(self.raw_standings)

    # intermediate
    @cached_property
    def int_matches(self) -> DataFrame:
        return intermediate.int_matches(self.stg_matches)

    @cached_property
    def int_seasons(self) -> DataFrame:
        return intermediate.int_seasons(self.stg_matches)

    # marts
    @cached_property
    def dim_competitions(self) -> DataFrame:
        return marts.dim_competitions(self.competitions)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return marts.dim_teams(self.stg_teams)

    @cached_property
    def dim_seasons(self) -> DataFrame:
        return marts.dim_seasons(self.int_seasons)

    @cached_property
    def calendar_bounds(self) -> DataFrame:
        return marts.calendar_bounds(self.int_seasons, self.stg_matches)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.calendar_bounds)

    @cached_property
    def fact_matches(self) -> DataFrame:
        return marts.fact_matches(self.int_matches)

    @cached_property
    def fact_team_matches(self) -> DataFrame:
        return marts.fact_team_matches(self.int_matches)

    @cached_property
    def league_results(self) -> DataFrame:
        return standings.league_results(self.fact_team_matches)

    @cached_property
    def fact_standings(self) -> DataFrame:
        return standings.fact_standings(self.fact_team_matches)

    def layers(self) -> "Layers":
        """Every layer by name, built lazily on first lookup."""
        return Layers(self)

    def marts(self) -> dict[str, DataFrame]:
        """The seven published marts, by name."""
        return {name: getattr(self, name) for name in
                ["dim_competitions", "dim_teams", "dim_seasons", "dim_date", "fact_matches",
                 "fact_team_matches", "fact_standings"]}


class Layers(Mapping):
    """Read-only name -> DataFrame view of a ``Model``, built on lookup."""

    NAMES = ("competitions", "raw_teams", "raw_matches", "raw_standings", "stg_matches", "stg_teams",
             "stg_standings", "int_matches", "int_seasons", "dim_competitions", "dim_teams", "dim_seasons",
             "dim_date", "fact_matches", "fact_team_matches", "fact_standings")

    def __init__(self, model: Model):
        self._model = model

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        return getattr(self._model, name)

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)
