"""Intermediate models: result flags and points per match, one row per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelake.functions.match import has_result, season_label, side_points


def int_matches(stg: DataFrame) -> DataFrame:
    """Typed matches plus ``has_result``, ``total_goals_ft`` and 3/1/0 points per side."""
    hr = has_result(F.col("status"))
    return stg.select(
        "match_id", "competition_code", "season_id", "kickoff_utc", "kickoff_date", "status",
        "stage", "group_name", "matchday", "home_team_id", "home_team_name", "away_team_id",
        "away_team_name", "winner", "duration", "home_score_ft", "away_score_ft",
        "home_score_ht", "away_score_ht",
        hr.alias("has_result"),
        (F.col("home_score_ft") + F.col("away_score_ft")).alias("total_goals_ft"),
        side_points(hr, F.col("winner"), "home").alias("home_points"),
        side_points(hr, F.col("winner"), "away").alias("away_points"),
        "_loaded_at",
    )


def int_seasons(stg: DataFrame) -> DataFrame:
    """One row per (competition_code, season_id), NULL season included.

    ``min`` picks the dates: it skips NULLs and is deterministic.
    """
    agg = stg.groupBy("competition_code", "season_id").agg(
        F.min("season_start_date").alias("season_start_date"),
        F.min("season_end_date").alias("season_end_date"),
        F.max("season_current_matchday").alias("current_matchday"),
    )
    return agg.select("competition_code", "season_id", "season_start_date", "season_end_date",
                      "current_matchday",
                      season_label(F.col("season_start_date"), F.col("season_end_date")).alias("season_label"))
