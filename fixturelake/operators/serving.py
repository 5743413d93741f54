"""Reporting queries over the marts: star joins, team and match measures,
recent form and semi-additive reads of the league table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelake.operators.quality import latest_rows, provider_latest_total

SK = ["competition_code", "season_id"]


def _one_per_key(dim: DataFrame, key: list[str], value: str) -> DataFrame:
    """One value per dimension key, so a repeated key cannot multiply facts."""
    return dim.where(F.col(key[-1]).isNotNull()).groupBy(*key).agg(F.min(value).alias(value))


def match_details(matches: DataFrame, competitions: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Each match with competition name, season label and both teams' names.

    ``dim_teams`` plays the home and the away role; every match is kept.
    """
    comp = _one_per_key(competitions, ["competition_code"], "competition_name")
    seas = _one_per_key(seasons, SK, "season_label")
    names = _one_per_key(teams, ["team_id"], "team_name")
    home = names.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = names.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    j = (matches.join(comp, "competition_code", "left").join(seas, SK, "left")
         .join(home, "home_team_id", "left").join(away, "away_team_id", "left"))
    return j.select("match_id", "competition_name", "season_label", "kickoff_date", "status",
                    "home_team_name", "away_team_name", "home_score_ft", "away_score_ft")


def team_measures(results: DataFrame) -> DataFrame:
    """Goals for and against and points per team and season, with home and away splits."""
    def total(c, cond=None):
        col = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")
    home, away = F.col("is_home"), ~F.col("is_home")
    return results.groupBy(*SK, "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        total("goals_for").alias("goals_for"), total("goals_against").alias("goals_against"),
        total("points").alias("points"),
        total("goals_for", home).alias("home_goals_for"), total("goals_against", home).alias("home_goals_against"),
        total("points", home).alias("home_points"),
        total("goals_for", away).alias("away_goals_for"), total("goals_against", away).alias("away_goals_against"),
        total("points", away).alias("away_points"),
    )


def team_form(results: DataFrame, n: int = 5) -> DataFrame:
    """The team's last ``n`` results, newest first, comma-joined ('W,D,L,W,W').

    A window keeps the newest ``n`` rows per team and season before any
    grouping, so no unbounded list is ever collected.
    """
    w = Window.partitionBy(*SK, "team_id").orderBy(F.desc("kickoff_utc"), F.desc("match_id"))
    recent = (results.where(F.col("result").isNotNull())
              .select(*SK, "team_id", "result", F.row_number().over(w).alias("rn"))
              .where(F.col("rn") <= n))
    g = recent.groupBy(*SK, "team_id").agg(F.sort_array(F.collect_list(F.struct("rn", "result"))).alias("l"))
    return g.select(*SK, "team_id", F.array_join(F.transform("l", lambda x: x["result"]), ",").alias("form"),
                    F.size("l").cast("int").alias("n_games"))


def match_measures(matches: DataFrame) -> DataFrame:
    """Results, total goals and home win rate per season."""
    res = matches.where(F.col("has_result"))
    return res.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.sum("total_goals_ft").cast("bigint").alias("total_goals"),
        (F.count_if(F.col("winner") == "HOME_TEAM") / F.count(F.lit(1))).alias("home_win_rate"),
    )


def standings_as_of(standings: DataFrame, as_of: str) -> DataFrame:
    """Each team's latest snapshot on or before ``as_of``; equal dates go to the higher matchday."""
    w = Window.partitionBy(*SK, "team_id").orderBy(F.desc("as_of_date"), F.desc("matchday"))
    kept = (standings.where(F.col("as_of_date") <= F.lit(as_of).cast("date"))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1))
    return kept.select(*SK, "team_id", "matchday", "as_of_date", "played", "points", "goal_difference",
                       "goals_for", "position")


def latest_snapshot(standings: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Each season's latest table, for the derived table and the provider's overall table."""
    derived = latest_rows(standings).select(
        F.lit("derived").alias("source"), *SK, "team_id", "matchday", "played", "points", "goals_for",
        "goal_difference")
    provider = provider_latest_total(stg_standings).select(
        F.lit("provider").alias("source"), *SK, "team_id", "matchday", F.col("played_games").alias("played"),
        "points", "goals_for", "goal_difference")
    return derived.unionByName(provider)


def recent_runs(load_runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest run-log rows (a distributed top-k)."""
    return load_runs.orderBy(F.desc("finished_at")).limit(n).select(
        "run_id", "started_at", "finished_at", "status", "rows_received", "rows_changed", "rows_deleted",
        "failures")
