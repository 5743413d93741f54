"""Declared schemas: the stored tables and the contracts of the seven marts."""

from __future__ import annotations

from pyspark.sql.types import StructType


def ddl(schema: str) -> str:
    """Schemas are kept as DDL text; ``struct`` parses one inside a session."""
    return schema


def struct(schema: str) -> StructType:
    return StructType.fromDDL(schema)


RAW_TEAMS = ddl("team_id bigint, competition_code string, payload string, _source_file string, "
                "_loaded_at timestamp_ntz")
RAW_MATCHES = ddl("match_id bigint, competition_code string, payload string, _source_file string, "
                  "_loaded_at timestamp_ntz")
RAW_STANDINGS = ddl("competition_code string, season_id bigint, team_id bigint, matchday int, "
                    "standing_type string, stage string, group_name string, payload string, "
                    "_source_file string, _loaded_at timestamp_ntz")
LOAD_RUNS = ddl("run_id string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
                "season int, refresh boolean, endpoints_loaded int, rows_received int, rows_changed int, "
                "rows_deleted int, failures string")
COMPETITIONS = ddl("competition_code string, competition_name string")
RESPONSES = ddl("response_id bigint, path string, landed_at timestamp_ntz, body string")

RAW_SCHEMAS = {"raw_teams": RAW_TEAMS, "raw_matches": RAW_MATCHES, "raw_standings": RAW_STANDINGS}

# What each accepted batch changed: the new rows of the raw tables and the matches deleted,
# with the response that brought them and where a row stood before.  ``batch`` numbers the
# batches in order; ``is_last`` marks the last change of a key among those stored together.
CHANGES = ddl("drop_date date, table_name string, change string, path string, match_id bigint, team_id bigint, "
              "competition_code string, season_id bigint, matchday int, standing_type string, stage string, "
              "group_name string, payload string, _source_file string, _loaded_at timestamp_ntz, "
              "old_competition_code string, old_season_id bigint, batch bigint, is_last boolean")
# What became of each landed response.
REPORTS = ddl("path string, drop_date date, competition_code string, endpoint string, status string, "
              "problem string, received int, skipped int, changed int, deleted int")
# How each season's stored matches stood at first and after every batch that changed them.
SEASONS = ddl("drop_date date, competition_code string, season_id bigint, added bigint, changed bigint, removed bigint, "
              "n_matches bigint, n_results bigint, newest_loaded_at timestamp_ntz")
LOGS = {"load_runs": LOAD_RUNS, "changes": CHANGES, "reports": REPORTS, "seasons": SEASONS}

RAW_KEYS = {
    "raw_teams": ["team_id"],
    "raw_matches": ["match_id"],
    "raw_standings": ["competition_code", "season_id", "team_id", "matchday", "standing_type"],
}

MART_CONTRACTS: dict[str, str] = {
    "dim_competitions": ddl("competition_code string, competition_name string"),
    "dim_teams": ddl("team_id bigint, team_name string, short_name string, tla string, area_name string, "
                     "founded_year int, venue string, club_colors string, crest_url string, website string"),
    "dim_seasons": ddl("season_id bigint, competition_code string, season_label string, "
                       "season_start_date date, season_end_date date, current_matchday int"),
    "dim_date": ddl("date_day date, year int, quarter int, month int, month_name string, month_start date, "
                    "iso_day_of_week int, day_name string, is_weekend boolean, week_start date"),
    "fact_matches": ddl("match_id bigint, competition_code string, season_id bigint, home_team_id bigint, "
                        "away_team_id bigint, kickoff_date date, stage string, group_name string, "
                        "status string, matchday int, kickoff_utc timestamp_ntz, winner string, "
                        "duration string, home_score_ft int, away_score_ft int, home_score_ht int, "
                        "away_score_ht int, total_goals_ft int, home_points int, away_points int, "
                        "has_result boolean, _loaded_at timestamp_ntz"),
    "fact_team_matches": ddl("match_id bigint, team_id bigint, opponent_team_id bigint, "
                             "competition_code string, season_id bigint, kickoff_date date, "
                             "kickoff_utc timestamp_ntz, matchday int, stage string, status string, "
                             "is_home boolean, has_result boolean, goals_for int, goals_against int, "
                             "goal_difference int, points int, result string, _loaded_at timestamp_ntz"),
    "fact_standings": ddl("competition_code string, season_id bigint, team_id bigint, matchday int, "
                          "as_of_date date, played int, won int, drawn int, lost int, goals_for int, "
                          "goals_against int, goal_difference int, points int, position int, "
                          "_loaded_at timestamp_ntz"),
}

MART_NAMES = list(MART_CONTRACTS)
MART_KEYS = {
    "dim_competitions": ["competition_code"],
    "dim_teams": ["team_id"],
    "dim_seasons": ["competition_code", "season_id"],
    "dim_date": ["date_day"],
    "fact_matches": ["match_id"],
    "fact_team_matches": ["match_id", "is_home"],
    "fact_standings": ["competition_code", "season_id", "team_id", "matchday"],
}
