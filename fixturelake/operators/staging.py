"""Staging: typed, one-row-per-raw-row views of the stored JSON payloads.

Each payload is parsed once into a variant in its own projection, then read
by path.  Nothing is filtered, so predicates on the copied columns still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelake.functions import json as J
from fixturelake.functions.match import normalise_status as _normalise_status

_V = "_v"


def _parsed(raw: DataFrame, keep: list[str]) -> DataFrame:
    return raw.select(*keep, J.parse("payload").alias(_V))


def stg_matches(raw_matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per stored match, with UTC kickoff date and repaired status; ``keep`` names further columns."""
    v = F.col(_V)
    base = _parsed(raw_matches, ["match_id", "competition_code", "_source_file", "_loaded_at", *keep])
    out = base.select(
        *keep, "match_id", "competition_code",
        J.get(v, "$.season.id", "bigint").alias("season_id"),
        J.get(v, "$.season.startDate", "date").alias("season_start_date"),
        J.get(v, "$.season.endDate", "date").alias("season_end_date"),
        J.get(v, "$.season.currentMatchday", "int").alias("season_current_matchday"),
        J.get(v, "$.utcDate", "string").try_cast("timestamp_ntz").alias("kickoff_utc"),
        J.get(v, "$.stage", "string").alias("stage"),
        J.get(v, "$.group", "string").alias("group_name"),
        J.get(v, "$.matchday", "int").alias("matchday"),
        J.get(v, "$.homeTeam.id", "bigint").alias("home_team_id"),
        J.get(v, "$.homeTeam.name", "string").alias("home_team_name"),
        J.get(v, "$.awayTeam.id", "bigint").alias("away_team_id"),
        J.get(v, "$.awayTeam.name", "string").alias("away_team_name"),
        J.get(v, "$.score.winner", "string").alias("winner"),
        J.get(v, "$.score.duration", "string").alias("duration"),
        J.get(v, "$.score.fullTime.home", "int").alias("home_score_ft"),
        J.get(v, "$.score.fullTime.away", "int").alias("away_score_ft"),
        J.get(v, "$.score.halfTime.home", "int").alias("home_score_ht"),
        J.get(v, "$.score.halfTime.away", "int").alias("away_score_ht"),
        "_source_file", "_loaded_at",
        J.get(v, "$.status", "string").alias("status_raw"),
    )
    return out.select(
        *[c for c in out.columns if c != "status_raw"],
        _normalise_status(F.col("status_raw")).alias("status"),
        "status_raw",
        F.to_date("kickoff_utc").alias("kickoff_date"),
    )


def normalise_status(raw_matches: DataFrame) -> DataFrame:
    """Raw and repaired status per stored match."""
    v = F.col(_V)
    base = _parsed(raw_matches, ["match_id"])
    status_raw = J.get(v, "$.status", "string")
    return base.select("match_id", status_raw.alias("status_raw"),
                       _normalise_status(status_raw).alias("status"))


def stg_teams(raw_teams: DataFrame) -> DataFrame:
    """One typed row per stored team with nine attributes."""
    v = F.col(_V)
    base = _parsed(raw_teams, ["team_id", "competition_code", "_source_file", "_loaded_at"])
    return base.select(
        "team_id", "competition_code",
        J.get(v, "$.name", "string").alias("team_name"),
        J.get(v, "$.shortName", "string").alias("short_name"),
        J.get(v, "$.tla", "string").alias("tla"),
        J.get(v, "$.crest", "string").alias("crest_url"),
        J.get(v, "$.founded", "int").alias("founded_year"),
        J.get(v, "$.venue", "string").alias("venue"),
        J.get(v, "$.clubColors", "string").alias("club_colors"),
        J.get(v, "$.website", "string").alias("website"),
        J.get(v, "$.area.name", "string").alias("area_name"),
        "_source_file", "_loaded_at",
    )


def stg_standings(raw_standings: DataFrame) -> DataFrame:
    """One typed row per stored provider table line; nothing dropped."""
    v = F.col(_V)
    base = _parsed(raw_standings, ["competition_code", "season_id", "team_id", "matchday",
                                   "standing_type", "stage", "group_name", "_source_file", "_loaded_at"])
    return base.select(
        "competition_code", "season_id", "team_id", "matchday", "standing_type",
        (F.col("standing_type") == "TOTAL").alias("is_total_standing"),
        "stage", "group_name",
        J.get(v, "$.position", "int").alias("position"),
        J.get(v, "$.playedGames", "int").alias("played_games"),
        J.get(v, "$.won", "int").alias("won"),
        J.get(v, "$.draw", "int").alias("draw"),
        J.get(v, "$.lost", "int").alias("lost"),
        J.get(v, "$.points", "int").alias("points"),
        J.get(v, "$.goalsFor", "int").alias("goals_for"),
        J.get(v, "$.goalsAgainst", "int").alias("goals_against"),
        J.get(v, "$.goalDifference", "int").alias("goal_difference"),
        J.get(v, "$.form", "string").alias("recent_form"),
        J.get(v, "$.team.name", "string").alias("team_name"),
        "_source_file", "_loaded_at",
    )
