"""Match-level column rules shared by staging, marts and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values the provider sends for a match.
MATCH_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "FINISHED", "SUSPENDED",
                  "POSTPONED", "CANCELLED", "AWARDED")
# Statuses that make a match count as a result.
RESULT_STATUSES = ("FINISHED", "AWARDED")
STAGES = ("REGULAR_SEASON",)
WINNERS = ("HOME_TEAM", "AWAY_TEAM", "DRAW")
DURATIONS = ("REGULAR", "EXTRA_TIME", "PENALTY_SHOOTOUT")
STANDING_TYPES = ("TOTAL", "HOME", "AWAY")
SIDE_RESULTS = ("W", "D", "L")

# A status that begins like 2027-03-06 is a kickoff time sent in place of a status.
DATE_SHAPED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def normalise_status(status_raw: Column) -> Column:
    """SCHEDULED for a date-shaped status, else the value unchanged."""
    return F.when(status_raw.rlike(DATE_SHAPED), F.lit("SCHEDULED")).otherwise(status_raw)


def has_result(status: Column) -> Column:
    """True for FINISHED or AWARDED; NULL status stays NULL."""
    return status.isin(*RESULT_STATUSES)


def side_points(has_res: Column, winner: Column, side: str) -> Column:
    """League points of one side, following ``winner`` and never the score.

    NULL without a result; a NULL ``has_result`` falls through to the winner.
    """
    win, loss = ("HOME_TEAM", "AWAY_TEAM") if side == "home" else ("AWAY_TEAM", "HOME_TEAM")
    return (F.when(~has_res, F.lit(None).cast("int"))
            .when(winner == win, F.lit(3))
            .when(winner == "DRAW", F.lit(1))
            .when(winner == loss, F.lit(0)))


def side_result(has_res: Column, goals_for: Column, goals_against: Column) -> Column:
    """W, D or L from the scores; NULL without a result or a score."""
    return (F.when(~has_res | has_res.isNull(), F.lit(None).cast("string"))
            .when(goals_for > goals_against, F.lit("W"))
            .when(goals_for == goals_against, F.lit("D"))
            .when(goals_for < goals_against, F.lit("L")))


def season_label(start: Column, end: Column) -> Column:
    """'2025' inside one calendar year, '2024/25' across two, NULL without dates."""
    return (F.when(start.isNull() | end.isNull(), F.lit(None).cast("string"))
            .when(F.year(start) == F.year(end), F.year(start).cast("string"))
            .otherwise(F.concat(F.year(start).cast("string"), F.lit("/"),
                                F.substring(F.year(end).cast("string"), -2, 2))))
