"""The star schema: four dimensions and the match facts.

``fact_team_matches`` unpivots each match into its two sides with one
``inline`` over a two-element array, so the matches are scanned once and the
step stays inside one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelake.functions.match import side_result as _side_result


def dim_competitions(competitions: DataFrame) -> DataFrame:
    """Competition dimension, straight from the scope list."""
    return competitions.select("competition_code", "competition_name")


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Type 1 team dimension, without the competition."""
    return stg_teams.select("team_id", "team_name", "short_name", "tla", "area_name", "founded_year",
                            "venue", "club_colors", "crest_url", "website")


def dim_seasons(int_seasons: DataFrame) -> DataFrame:
    """Season dimension with its display label."""
    return int_seasons.select("season_id", "competition_code", "season_label", "season_start_date",
                              "season_end_date", "current_matchday")


def calendar_bounds(int_seasons: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """One row: first and last day the calendar covers, NULLs skipped."""
    s = int_seasons.agg(F.min("season_start_date").alias("s_first"), F.max("season_end_date").alias("s_last"))
    m = stg_matches.agg(F.min("kickoff_date").alias("k_first"), F.max("kickoff_date").alias("k_last"))
    return s.crossJoin(m).select(
        F.least("s_first", "k_first").alias("first_day"),
        F.greatest("s_last", "k_last").alias("last_day"),
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day between the bounds, inclusive, with calendar attributes.

    Only date arithmetic is used, so the session time zone plays no part.
    """
    days = bounds.where(F.col("first_day") <= F.col("last_day")).select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_day"))
    d = F.col("date_day")
    iso = (F.weekday(d) + 1)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start"),
        iso.alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso.isin(6, 7).alias("is_weekend"),
        F.date_sub(d, F.weekday(d)).alias("week_start"),
    )


FACT_MATCH_COLUMNS = ["match_id", "competition_code", "season_id", "home_team_id", "away_team_id",
                      "kickoff_date", "stage", "group_name", "status", "matchday", "kickoff_utc",
                      "winner", "duration", "home_score_ft", "away_score_ft", "home_score_ht",
                      "away_score_ht", "total_goals_ft", "home_points", "away_points", "has_result",
                      "_loaded_at"]


def fact_matches(int_matches: DataFrame) -> DataFrame:
    """The 22-column match fact; team names dropped."""
    return int_matches.select(*FACT_MATCH_COLUMNS)


def fact_team_matches(int_matches: DataFrame) -> DataFrame:
    """Each match once per side, from that team's point of view."""
    def side(team, opp, is_home, gf, ga, pts):
        return F.struct(F.col(team).alias("team_id"), F.col(opp).alias("opponent_team_id"),
                        F.lit(is_home).alias("is_home"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"), F.col(pts).alias("points"))
    sides = int_matches.select(
        "match_id", "competition_code", "season_id", "kickoff_date", "kickoff_utc", "matchday",
        "stage", "status", "has_result", "_loaded_at",
        F.inline(F.array(
            side("home_team_id", "away_team_id", True, "home_score_ft", "away_score_ft", "home_points"),
            side("away_team_id", "home_team_id", False, "away_score_ft", "home_score_ft", "away_points"),
        )),
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides.select(
        "match_id", "team_id", "opponent_team_id", "competition_code", "season_id", "kickoff_date",
        "kickoff_utc", "matchday", "stage", "status", "is_home", "has_result", gf, ga,
        (gf - ga).alias("goal_difference"), "points",
        _side_result(F.col("has_result"), gf, ga).alias("result"),
        "_loaded_at",
    )


def side_result(team_matches: DataFrame) -> DataFrame:
    """Goal difference and W/D/L per side, from the scores only."""
    return team_matches.select("match_id", "is_home", "team_id", "goal_difference", "result")
