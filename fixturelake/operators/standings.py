"""Point-in-time league tables: the table after every matchday, as of a date.

The steps follow the season's life.  Rounds are counted per matchday label;
a label is *played* once a strict majority of its fixtures has a result.
A played round ends at its last result within three days of its lower-median
result date, so one postponed game does not stretch it.  Snapshot dates are
the running maximum of those ends; the latest snapshot takes the season's
last result date.  Every result then goes to the one snapshot whose date
window holds its kickoff, whatever matchday it was scheduled for, and the
per-window deltas are summed into running totals and ranked.

Every key starts with the season key, and the heavy inputs are aggregated
before they are joined: results are reduced to one row per
(season, team, kickoff date) before they meet the snapshot windows, and the
date-to-window mapping is computed on distinct dates only.  That keeps the
cost linear in the number of results, never results times snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelake import session

SK = ["competition_code", "season_id"]
ROUND = SK + ["matchday"]
TOLERANCE_DAYS = 3

_TOTAL_COLUMNS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def regular_season(tm: DataFrame) -> DataFrame:
    """Team-grain rows of the regular season."""
    return tm.where(F.col("stage") == "REGULAR_SEASON")


def league_results(tm: DataFrame) -> DataFrame:
    """Regular-season sides that have a result; every column kept."""
    return tm.where((F.col("stage") == "REGULAR_SEASON") & F.col("has_result"))


def round_progress(tm: DataFrame) -> DataFrame:
    """Distinct fixtures and results per (season, matchday); NULL matchday is a group."""
    reg = regular_season(tm)
    return reg.groupBy(*ROUND).agg(
        F.count_distinct("match_id").alias("n_fixtures"),
        F.count_distinct(F.when(F.col("has_result"), F.col("match_id"))).alias("n_results"),
    )


def round_medians(results: DataFrame) -> DataFrame:
    """Lower median kickoff date of each round's results (position ceil(n/2))."""
    med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(kickoff_date))")
    return results.groupBy(*ROUND).agg(med.alias("_m")).select(
        *ROUND, F.date_from_unix_date(F.col("_m").cast("int")).alias("median_date"))


def round_ends(results: DataFrame, medians: DataFrame, tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Latest result date within ``tolerance_days`` (inclusive) of the round's median."""
    days = results.select(*ROUND, "kickoff_date").distinct()
    m = medians.where(F.col("median_date").isNotNull() & F.col("matchday").isNotNull())
    return (days.join(m, ROUND)
            .where(F.abs(F.datediff("kickoff_date", "median_date")) <= tolerance_days)
            .groupBy(*ROUND).agg(F.max("kickoff_date").alias("round_end_date")))


def _is_played(n_results="n_results", n_fixtures="n_fixtures"):
    return F.col(n_results) * 2 > F.col(n_fixtures)


def latest_round(progress: DataFrame) -> DataFrame:
    """Highest non-null matchday where a strict majority of fixtures has a result."""
    return (progress.where(_is_played() & F.col("matchday").isNotNull())
            .groupBy(*SK).agg(F.max("matchday").alias("latest_matchday")))


def round_labels(progress: DataFrame, latest: DataFrame, ends: DataFrame) -> DataFrame:
    """Labels up to the latest played round; only played rounds keep an end date."""
    kept = (progress.join(latest, SK)
            .where(F.col("matchday").isNotNull() & (F.col("matchday") <= F.col("latest_matchday"))))
    return kept.join(ends, ROUND, "left").select(
        *ROUND,
        F.when(_is_played(), F.col("round_end_date")).alias("round_end_date"),
        (F.col("matchday") == F.col("latest_matchday")).alias("is_latest"),
    )


def snapshot_dates(labels: DataFrame) -> DataFrame:
    """Running maximum of round end dates in matchday order; never moves back."""
    w = Window.partitionBy(*SK).orderBy("matchday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return labels.select(*ROUND, F.max("round_end_date").over(w).alias("as_of_date"), "is_latest")


def season_bounds(tm: DataFrame) -> DataFrame:
    """First and last result date and newest load stamp per season (regular season)."""
    reg = regular_season(tm)
    result_day = F.when(F.col("has_result"), F.col("kickoff_date"))
    return reg.groupBy(*SK).agg(
        F.min(result_day).alias("first_result_date"),
        F.max(result_day).alias("last_result_date"),
        F.max("_loaded_at").alias("loaded_at"),
    )


def snapshot_windows(dates: DataFrame, bounds: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Final as-of date per label: latest takes the last result date, leading
    dateless labels the day before the first result."""
    j = dates.join(bounds, SK)
    as_of = (F.when(F.col("is_latest"), F.col("last_result_date"))
             .otherwise(F.coalesce(F.col("as_of_date"), F.date_sub("first_result_date", 1))))
    cols = [*ROUND, as_of.alias("as_of_date")]
    if keep_loaded_at:
        cols.append("loaded_at")
    return j.select(*cols)


def snapshot_intervals(windows: DataFrame) -> DataFrame:
    """Adds the previous label's as-of date, the lower bound of each window."""
    w = Window.partitionBy(*SK).orderBy("matchday")
    return windows.select(*ROUND, "as_of_date", F.lag("as_of_date").over(w).alias("prev_as_of_date"))


def result_day_windows(results: DataFrame, intervals: DataFrame) -> DataFrame:
    """Maps each distinct (season, kickoff date) of a result to its snapshot label.

    Windows of one season do not overlap, so each date gets at most one
    label.  Only distinct dates meet the intervals, which keeps the range
    condition off the large side.
    """
    days = results.where(F.col("kickoff_date").isNotNull()).select(*SK, "kickoff_date").distinct()
    i = intervals.select(*SK, F.col("matchday").alias("snapshot_matchday"), "as_of_date", "prev_as_of_date")
    return (days.join(i, SK)
            .where((F.col("kickoff_date") <= F.col("as_of_date"))
                   & (F.col("prev_as_of_date").isNull() | (F.col("kickoff_date") > F.col("prev_as_of_date"))))
            .select(*SK, "kickoff_date", "snapshot_matchday"))


def bucket_results(results: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each result row with the snapshot whose window holds its kickoff date."""
    day_map = result_day_windows(results, intervals)
    return results.join(day_map, [*SK, "kickoff_date"]).select(
        "match_id", "is_home", "team_id", *SK, "snapshot_matchday", "kickoff_date")


def snapshot_deltas(results: DataFrame, intervals: DataFrame) -> DataFrame:
    """Games, results, goals and points each team added within each window.

    Results are first reduced per (season, team, kickoff date) — a partial
    aggregate on the map side — then mapped to their window and summed.
    """
    r = F.col("result")
    per_day = results.groupBy(*SK, "team_id", "kickoff_date").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(r == "W").alias("won"),
        F.count_if(r == "D").alias("drawn"),
        F.count_if(r == "L").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("points").alias("points"),
    )
    day_map = result_day_windows(results, intervals)
    return (per_day.join(day_map, [*SK, "kickoff_date"])
            .groupBy(*SK, "team_id", F.col("snapshot_matchday").alias("matchday"))
            .agg(*[F.sum(c).alias(c) for c in ["played", "won", "drawn", "lost"]],
                 *[F.sum(c).alias(c) for c in ["goals_for", "goals_against", "points"]]))


def team_scaffold(results: DataFrame, windows: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every team with a result times every label of its season, gaps as 0."""
    teams = results.select(*SK, "team_id").distinct()
    extra = [c for c in windows.columns if c not in (*ROUND, "as_of_date")]
    grid = teams.join(windows, SK)
    g, d = grid.alias("g"), deltas.alias("d")
    cond = [F.col("g.competition_code") == F.col("d.competition_code"),
            F.col("g.season_id") == F.col("d.season_id"),
            F.col("g.team_id").eqNullSafe(F.col("d.team_id")),
            F.col("g.matchday") == F.col("d.matchday")]
    return g.join(d, cond, "left").select(
        *[F.col(f"g.{c}") for c in [*SK, "team_id", "matchday", "as_of_date"]],
        *[F.coalesce(F.col(f"d.{c}"), F.lit(0)).cast("bigint").alias(c) for c in _TOTAL_COLUMNS],
        *[F.col(f"g.{c}") for c in extra],
    )


def cumulative_totals(scaffold: DataFrame) -> DataFrame:
    """Running season totals per team in matchday order, as int."""
    w = (Window.partitionBy(*SK, "team_id").orderBy("matchday")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    extra = [c for c in scaffold.columns if c not in (*SK, "team_id", "matchday", "as_of_date", *_TOTAL_COLUMNS)]
    sums = {c: F.sum(c).over(w).cast("int") for c in _TOTAL_COLUMNS}
    return scaffold.select(
        *SK, "team_id", "matchday", "as_of_date",
        *[sums[c].alias(c) for c in ["played", "won", "drawn", "lost", "goals_for", "goals_against"]],
        (sums["goals_for"] - sums["goals_against"]).alias("goal_difference"),
        sums["points"].alias("points"),
        *extra,
    )


def league_position(totals: DataFrame) -> DataFrame:
    """Rank per snapshot by points, goal difference, goals for; ties share and skip."""
    w = Window.partitionBy(*ROUND).orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return totals.withColumn("position", F.rank().over(w).cast("int"))


STANDINGS_COLUMNS = ["competition_code", "season_id", "team_id", "matchday", "as_of_date", "played", "won",
                     "drawn", "lost", "goals_for", "goals_against", "goal_difference", "points", "position",
                     "_loaded_at"]

_INPUT_COLUMNS = ["match_id", "is_home", "team_id", *SK, "kickoff_date", "matchday", "stage", "has_result",
                  "goals_for", "goals_against", "points", "result", "_loaded_at"]


def fact_standings(tm: DataFrame, materialize: bool = True) -> DataFrame:
    """The league table after every matchday, as of a date, per season.

    ``tm`` is team-grain match rows (``fact_team_matches``).  With
    ``materialize`` the pruned regular-season input is saved once,
    because six branches read it and it comes from parsed JSON.
    """
    reg = regular_season(tm).where(F.col("season_id").isNotNull()).select(*_INPUT_COLUMNS)
    if materialize:
        reg = session.saved(reg, "season-results")
    results = reg.where(F.col("has_result"))
    progress = round_progress(reg)
    ends = round_ends(results, round_medians(results))
    labels = round_labels(progress, latest_round(progress), ends)
    windows = snapshot_windows(snapshot_dates(labels), season_bounds(reg), keep_loaded_at=True)
    intervals = snapshot_intervals(windows.drop("loaded_at"))
    deltas = snapshot_deltas(results, intervals)
    totals = cumulative_totals(team_scaffold(results, windows, deltas))
    return league_position(totals).select(*STANDINGS_COLUMNS[:-1], F.col("loaded_at").alias("_loaded_at"))
