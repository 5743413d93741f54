"""Data-quality checks.  Each returns the offending rows; empty means pass.

Generic checks (not null, unique, accepted values, relationships) take a
list of (model, column) targets and run one aggregate per target, so a
check scans each model once per column group and never collects rows to
the driver.  Contract checks compare schemas only and run no job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fixturelake.functions import match as rules

SK = ["competition_code", "season_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(col: str) -> F.Column:
    return F.col(col).cast("string")


def check_not_null(models: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """(model, column_name, n_null) for each listed column holding NULLs.

    One pass per model counts the NULLs of all its listed columns.
    """
    frames = []
    for model, cols in columns.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("n_null"))
            for c in cols])))
        frames.append(stacked)
    return _union(frames).where(F.col("n_null") > 0)


def check_unique(models: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """(model, column_name, value, n_rows) for repeated non-null values."""
    frames = []
    for model, col in columns:
        g = (models[model].where(F.col(col).isNotNull()).groupBy(col).count()
             .where(F.col("count") > 1))
        frames.append(g.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                               _as_text(col).alias("value"), F.col("count").alias("n_rows")))
    return _union(frames)


def grain_text(cols: list[str]) -> F.Column:
    """Grain values as text joined by '|', NULL written as 'null'."""
    return F.concat_ws("|", *[F.coalesce(_as_text(c), F.lit("null")) for c in cols])


def check_unique_combination(models: dict[str, DataFrame], grains: dict[str, list[str]]) -> DataFrame:
    """(model, grain, n_rows) for grains that occur more than once; NULLs group together."""
    frames = []
    for model, cols in grains.items():
        g = models[model].groupBy(*cols).count().where(F.col("count") > 1)
        frames.append(g.select(F.lit(model).alias("model"), grain_text(cols).alias("grain"),
                               F.col("count").alias("n_rows")))
    return _union(frames)


def check_accepted_values(models: dict[str, DataFrame], lists: list[tuple[str, str, tuple[str, ...]]]) -> DataFrame:
    """(model, column_name, value, n_rows) for non-null values outside their list."""
    frames = []
    for model, col, values in lists:
        g = (models[model].where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
             .groupBy(col).count())
        frames.append(g.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                               _as_text(col).alias("value"), F.col("count").alias("n_rows")))
    return _union(frames)


def check_relationships(models: dict[str, DataFrame], links: list[tuple[str, str, str, str]]) -> DataFrame:
    """(model, column_name, value, n_rows) for non-null foreign keys with no parent.

    All references to one parent key are unioned and counted per value (a
    partial aggregate), then meet that parent in a single anti join, so the
    check costs one join per parent, not one per link.
    """
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, col, parent, key in links:
        by_parent.setdefault((parent, key), []).append((child, col))
    frames = []
    for (parent, key), children in by_parent.items():
        refs = _union([models[child].where(F.col(col).isNotNull())
                       .select(F.lit(child).alias("model"), F.lit(col).alias("column_name"), F.col(col).alias("_k"))
                       for child, col in children])
        counted = refs.groupBy("model", "column_name", "_k").agg(F.count(F.lit(1)).alias("n_rows"))
        parents = models[parent].select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = counted.join(parents, "_k", "left_anti")
        frames.append(orphans.select("model", "column_name", F.col("_k").cast("string").alias("value"), "n_rows"))
    return _union(frames)


CONTRACT_SCHEMA = "mart string, column_name string, problem string, expected_type string, actual_type string"


def contract_problems(mart: str, actual: StructType, expected: StructType) -> list[tuple]:
    """Missing, extra or mistyped columns; nullability and order are ignored."""
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    out = []
    for name, t in exp.items():
        if name not in act:
            out.append((mart, name, "missing", t, None))
        elif act[name] != t:
            out.append((mart, name, "type", t, act[name]))
    for name, t in act.items():
        if name not in exp:
            out.append((mart, name, "extra", None, t))
    return out


def check_contract(spark: SparkSession, marts: dict[str, DataFrame], contracts: dict[str, StructType]) -> DataFrame:
    """One row per mart column that breaks its declared contract (schemas only)."""
    rows = []
    for name, expected in contracts.items():
        rows.extend(contract_problems(name, marts[name].schema, expected))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def check_scores_never_negative(matches: DataFrame) -> DataFrame:
    scores = ["home_score_ft", "away_score_ft", "home_score_ht", "away_score_ht"]
    cond = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in scores])
    return matches.where(cond).select("match_id", *scores)


def check_results_have_scores(matches: DataFrame) -> DataFrame:
    cond = F.col("has_result") & (F.col("home_score_ft").isNull() | F.col("away_score_ft").isNull()
                                  | F.col("winner").isNull())
    return matches.where(cond).select("match_id", "status", "winner", "home_score_ft", "away_score_ft")


def expected_winner(home: F.Column, away: F.Column) -> F.Column:
    """HOME_TEAM or AWAY_TEAM by the score; DRAW otherwise, also for a NULL score."""
    return F.when(home > away, "HOME_TEAM").when(home < away, "AWAY_TEAM").otherwise("DRAW")


def check_winner_matches_score(matches: DataFrame) -> DataFrame:
    exp = expected_winner(F.col("home_score_ft"), F.col("away_score_ft"))
    cond = F.col("has_result") & (F.col("duration") == "REGULAR") & ~F.col("winner").eqNullSafe(exp)
    return matches.where(cond).select("match_id", "winner", "home_score_ft", "away_score_ft")


def check_season_attributes(stg_matches: DataFrame) -> DataFrame:
    g = stg_matches.groupBy(*SK).agg(F.count_distinct("season_start_date").alias("n_start_dates"),
                                     F.count_distinct("season_end_date").alias("n_end_dates"))
    return g.where((F.col("n_start_dates") > 1) | (F.col("n_end_dates") > 1))


def check_points_consistent(standings: DataFrame) -> DataFrame:
    cond = F.col("points") != 3 * F.col("won") + F.col("drawn")
    return standings.where(cond).select(*SK, "team_id", "matchday", "points", "won", "drawn")


def check_snapshots_move_forward(standings: DataFrame) -> DataFrame:
    """A team's as-of date or games played falling as the matchday rises."""
    w = Window.partitionBy(*SK, "team_id").orderBy("matchday")
    s = standings.select(*SK, "team_id", "matchday", "as_of_date", "played",
                         F.lag("as_of_date").over(w).alias("prev_as_of_date"),
                         F.lag("played").over(w).alias("prev_played"))
    return s.where((F.col("as_of_date") < F.col("prev_as_of_date")) | (F.col("played") < F.col("prev_played")))


def check_fixtures_complete(matches: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Seasons, teams and matchdays that break a double round-robin of n teams."""
    reg = matches.where(F.col("stage") == "REGULAR_SEASON")
    season = reg.groupBy(*SK).agg(F.count_distinct("home_team_id").alias("n"),
                                  F.count(F.lit(1)).alias("f"),
                                  F.count_distinct("matchday").alias("m"))
    n = F.col("n")
    season_rows = season.where((F.col("f") != n * (n - 1)) | (F.col("m") != 2 * (n - 1))).select(
        *SK, F.lit(None).cast("bigint").alias("team_id"), F.lit(None).cast("int").alias("matchday"),
        F.format_string("season has %d fixtures over %d matchdays for %d teams",
                        F.col("f"), F.col("m"), n).alias("problem"))
    sizes = season.select(*SK, "n")
    teams = (team_matches.where(F.col("stage") == "REGULAR_SEASON")
             .groupBy(*SK, "team_id").agg(F.count_if(F.col("is_home")).alias("h"),
                                          F.count_if(~F.col("is_home")).alias("a")))
    team_rows = teams.join(sizes, SK).where((F.col("h") != n - 1) | (F.col("a") != n - 1)).select(
        *SK, "team_id", F.lit(None).cast("int").alias("matchday"),
        F.format_string("team has %d home / %d away games", F.col("h"), F.col("a")).alias("problem"))
    days = reg.groupBy(*SK, "matchday").agg(F.count(F.lit(1)).alias("k"))
    day_rows = days.join(sizes, SK).where(F.col("k").cast("double") != n.cast("double") / 2).select(
        *SK, F.lit(None).cast("bigint").alias("team_id"), "matchday",
        F.format_string("matchday has %d fixtures", F.col("k")).alias("problem"))
    return season_rows.unionByName(team_rows).unionByName(day_rows)


MAX_MATCH_GOALS = 12
MIN_SEASON_RESULTS = 100
SEASON_AVERAGE_BOUNDS = (1.8, 4.0)


def check_goals_plausible(matches: DataFrame, max_goals: int = MAX_MATCH_GOALS,
                          min_results: int = MIN_SEASON_RESULTS,
                          bounds: tuple[float, float] = SEASON_AVERAGE_BOUNDS) -> DataFrame:
    """Results over ``max_goals`` goals, and season averages outside ``bounds``.

    The average is rounded half up to hundredths in integer arithmetic, so
    no binary fraction creeps in.
    """
    res = matches.where(F.col("has_result"))
    match_rows = res.where(F.col("total_goals_ft") > max_goals).select(
        *SK, "match_id", F.col("total_goals_ft").cast("double").alias("value"),
        F.lit(f"match has more than {max_goals} goals").alias("problem"))
    season = res.groupBy(*SK).agg(F.count(F.lit(1)).alias("n"),
                                   F.sum("total_goals_ft").alias("s"),
                                   F.count("total_goals_ft").alias("c"))
    hundredths = F.floor((F.col("s") * 200 + F.col("c")) / (F.col("c") * 2))
    avg = F.col("s") / F.col("c")
    text = F.regexp_replace((hundredths / 100).cast("decimal(20,2)").cast("string"), r"\.?0+$", "")
    lo, hi = bounds
    season_rows = (season.where((F.col("n") >= min_results) & (F.col("c") > 0)
                                & ((avg < lo) | (avg > hi)))
                   .select(*SK, F.lit(None).cast("bigint").alias("match_id"),
                           (hundredths / 100).cast("double").alias("value"),
                           F.format_string("season averages %s goals over %d results", text, F.col("n"))
                           .alias("problem")))
    return match_rows.unionByName(season_rows)


def latest_rows(df: DataFrame, by: list[str] = SK) -> DataFrame:
    """Every row at the highest matchday of its group (ties all kept)."""
    w = Window.partitionBy(*by).orderBy(F.desc("matchday"))
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def check_matchdays_contiguous(standings: DataFrame) -> DataFrame:
    g = standings.groupBy(*SK).agg(
        F.min("matchday").alias("first_matchday"), F.max("matchday").alias("last_matchday"),
        F.count_distinct("matchday").alias("n_matchdays"), F.count_distinct("team_id").alias("n_teams"),
        F.count(F.lit(1)).alias("n_rows"))
    return g.where((F.col("first_matchday") != 1) | (F.col("n_matchdays") != F.col("last_matchday"))
                   | (F.col("n_rows") != F.col("n_teams") * F.col("n_matchdays")))


def without_awarded(standings: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Latest derived table minus each team's awarded games, which the provider leaves out."""
    latest = latest_rows(standings)
    awarded = (team_matches.where((F.col("stage") == "REGULAR_SEASON") & (F.col("status") == "AWARDED"))
               .groupBy(*SK, "team_id").agg(F.count(F.lit(1)).alias("a_n"), F.sum("points").alias("a_p"),
                                            F.sum("goal_difference").alias("a_gd"),
                                            F.sum("goals_for").alias("a_gf")))
    j = latest.join(awarded, [*SK, "team_id"], "left")

    def minus(c, a):
        return (F.col(c) - F.coalesce(F.col(a), F.lit(0))).cast("int").alias(c)
    return j.select(*SK, "team_id", minus("played", "a_n"), minus("points", "a_p"),
                    minus("goal_difference", "a_gd"), minus("goals_for", "a_gf"))


def provider_latest_total(stg_standings: DataFrame) -> DataFrame:
    """The provider's overall table at each season's highest stored matchday."""
    total = stg_standings.where(F.col("standing_type") == "TOTAL").select(
        *SK, "team_id", "matchday", "played_games", "points", "goal_difference", "goals_for")
    return latest_rows(total.distinct())


def comparable_seasons(standings: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Seasons present both in the derived table and in the provider's overall table."""
    provider = stg_standings.where(F.col("standing_type") == "TOTAL").select(*SK)
    return standings.select(*SK).intersect(provider)


def reconcile_standings(standings: DataFrame, team_matches: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Teams whose adjusted final figures differ from the provider's latest table."""
    derived = without_awarded(standings, team_matches).alias("d")
    official = provider_latest_total(stg_standings).alias("o")
    keys = [*SK, "team_id"]
    cond = [F.col(f"d.{k}") == F.col(f"o.{k}") for k in keys]
    j = derived.join(official, cond, "full")
    out = j.select(
        *[F.coalesce(F.col(f"d.{k}"), F.col(f"o.{k}")).alias(k) for k in keys],
        F.col("d.played").alias("played"), F.col("o.played_games").alias("official_played"),
        F.col("d.points").alias("points"), F.col("o.points").alias("official_points"),
        F.col("d.goal_difference").alias("goal_difference"),
        F.col("o.goal_difference").alias("official_goal_difference"),
        F.col("d.goals_for").alias("goals_for"), F.col("o.goals_for").alias("official_goals_for"),
    )
    differs = (~F.col("played").eqNullSafe(F.col("official_played"))
               | ~F.col("points").eqNullSafe(F.col("official_points"))
               | ~F.col("goal_difference").eqNullSafe(F.col("official_goal_difference"))
               | ~F.col("goals_for").eqNullSafe(F.col("official_goals_for")))
    seasons = comparable_seasons(standings, stg_standings)
    return out.where(differs).join(seasons, SK, "left_semi")


FRESHNESS_WARN_HOURS = 26
FRESHNESS_ERROR_HOURS = 72


def source_freshness(load_runs: DataFrame, now: str, warn_hours: int = FRESHNESS_WARN_HOURS,
                     error_hours: int = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Age of the last successful load, graded pass, warn or error (advisory)."""
    last = load_runs.where(F.col("status") == "success").agg(F.max("finished_at").alias("last_success"))
    age = F.timestamp_diff("SECOND", F.col("last_success"), F.lit(now).cast("timestamp_ntz"))
    return last.select("last_success", age.alias("age_seconds")).select(
        "last_success", "age_seconds",
        F.when(F.col("last_success").isNull(), "error")
        .when(F.col("age_seconds") > error_hours * 3600, "error")
        .when(F.col("age_seconds") > warn_hours * 3600, "warn")
        .otherwise("pass").alias("state"))


# What the warehouse checks, by model.
NOT_NULL_COLUMNS = {
    "stg_teams": ["team_id", "team_name", "competition_code"],
    "stg_matches": ["match_id", "competition_code", "season_id", "status", "stage"],
    "stg_standings": ["standing_type"],
    "competitions": ["competition_code"],
    "dim_competitions": ["competition_code"],
    "dim_teams": ["team_id"],
    "dim_seasons": ["season_id", "competition_code"],
    "dim_date": ["date_day"],
    "fact_matches": ["match_id", "competition_code", "season_id", "home_team_id", "away_team_id",
                     "kickoff_date"],
    "fact_team_matches": ["match_id", "team_id", "competition_code", "season_id", "kickoff_date"],
    "fact_standings": ["competition_code", "season_id", "team_id", "as_of_date"],
}

UNIQUE_COLUMNS = [("stg_teams", "team_id"), ("stg_matches", "match_id"), ("competitions", "competition_code"),
                  ("dim_competitions", "competition_code"), ("dim_teams", "team_id"),
                  ("dim_seasons", "season_id"), ("dim_date", "date_day"), ("fact_matches", "match_id")]

UNIQUE_GRAINS = {
    "fact_team_matches": ["match_id", "team_id"],
    "fact_standings": ["competition_code", "season_id", "team_id", "matchday"],
}

ACCEPTED_VALUES = [
    ("stg_matches", "status", rules.MATCH_STATUSES),
    ("stg_matches", "stage", rules.STAGES),
    ("stg_matches", "winner", rules.WINNERS),
    ("stg_matches", "duration", rules.DURATIONS),
    ("stg_standings", "standing_type", rules.STANDING_TYPES),
    ("fact_team_matches", "result", rules.SIDE_RESULTS),
]

RELATIONSHIPS = [
    ("dim_seasons", "competition_code", "dim_competitions", "competition_code"),
    ("fact_matches", "competition_code", "dim_competitions", "competition_code"),
    ("fact_matches", "season_id", "dim_seasons", "season_id"),
    ("fact_matches", "home_team_id", "dim_teams", "team_id"),
    ("fact_matches", "away_team_id", "dim_teams", "team_id"),
    ("fact_matches", "kickoff_date", "dim_date", "date_day"),
    ("fact_team_matches", "match_id", "fact_matches", "match_id"),
    ("fact_team_matches", "team_id", "dim_teams", "team_id"),
    ("fact_team_matches", "competition_code", "dim_competitions", "competition_code"),
    ("fact_team_matches", "season_id", "dim_seasons", "season_id"),
    ("fact_team_matches", "kickoff_date", "dim_date", "date_day"),
    ("fact_standings", "competition_code", "dim_competitions", "competition_code"),
    ("fact_standings", "season_id", "dim_seasons", "season_id"),
    ("fact_standings", "team_id", "dim_teams", "team_id"),
    ("fact_standings", "as_of_date", "dim_date", "date_day"),
]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) per table; an empty table counts 0."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
                   for name, df in tables.items()])
