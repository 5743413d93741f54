"""Building, checking and publishing the seven marts.

The marts are first written to a staging folder under the shared
checkpoint folder; every check then reads the staged marts, so the JSON is
parsed once however many checks run.  Only when all checks pass are the
staged marts copied to the published folders, one folder per mart,
replacing earlier output.  A failed check leaves published output as it
was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake import schemas, session
from fixturelake.model import Model
from fixturelake.operators import quality as Q

log = logging.getLogger(__name__)

CHECK_NAMES = ["check_not_null", "check_unique", "check_unique_combination", "check_accepted_values",
               "check_relationships", "check_contract", "check_scores_never_negative",
               "check_results_have_scores", "check_winner_matches_score", "check_season_attributes",
               "check_points_consistent", "check_snapshots_move_forward", "check_fixtures_complete",
               "check_goals_plausible", "reconcile_standings", "check_matchdays_contiguous"]


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes each mart to ``<out>/<name>`` (overwrite), in contract column
    order, and returns (mart_name, n_rows) read back from what was written."""
    counts = []
    for name, df in marts.items():
        cols = schemas.struct(schemas.MART_CONTRACTS[name]).fieldNames()
        path = f"{out.rstrip('/')}/{name}"
        df.select(*cols).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("mart_name"), "n_rows"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def staged_marts(spark: SparkSession, model: Model) -> dict[str, DataFrame]:
    """Writes the seven marts once to a staging folder and reads them back."""
    stage = session.scratch_path(spark, "marts-stage")
    export_marts(spark, model.marts(), stage).collect()
    return {name: spark.read.schema(schemas.struct(schemas.MART_CONTRACTS[name])).parquet(f"{stage}/{name}")
            for name in schemas.MART_NAMES}


def run_checks(spark: SparkSession, model: Model, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every data check over the staged marts, by check name."""
    layers = {"stg_teams": model.stg_teams, "stg_matches": model.stg_matches,
              "stg_standings": model.stg_standings, "competitions": model.competitions, **marts}
    contracts = {k: schemas.struct(v) for k, v in schemas.MART_CONTRACTS.items()}
    fm, tm, fs = marts["fact_matches"], marts["fact_team_matches"], marts["fact_standings"]
    return {
        "check_not_null": Q.check_not_null(layers, Q.NOT_NULL_COLUMNS),
        "check_unique": Q.check_unique(layers, Q.UNIQUE_COLUMNS),
        "check_unique_combination": Q.check_unique_combination(layers, Q.UNIQUE_GRAINS),
        "check_accepted_values": Q.check_accepted_values(layers, Q.ACCEPTED_VALUES),
        "check_relationships": Q.check_relationships(layers, Q.RELATIONSHIPS),
        "check_contract": Q.check_contract(spark, model.marts(), contracts),
        "check_scores_never_negative": Q.check_scores_never_negative(fm),
        "check_results_have_scores": Q.check_results_have_scores(fm),
        "check_winner_matches_score": Q.check_winner_matches_score(fm),
        "check_season_attributes": Q.check_season_attributes(model.stg_matches),
        "check_points_consistent": Q.check_points_consistent(fs),
        "check_snapshots_move_forward": Q.check_snapshots_move_forward(fs),
        "check_fixtures_complete": Q.check_fixtures_complete(fm, tm),
        "check_goals_plausible": Q.check_goals_plausible(fm),
        "reconcile_standings": Q.reconcile_standings(fs, tm, model.stg_standings),
        "check_matchdays_contiguous": Q.check_matchdays_contiguous(fs),
    }


def violations(spark: SparkSession, model: Model, marts: dict[str, DataFrame]) -> dict[str, int]:
    """The number of violations that each check finds in the staged marts, all from one Spark job."""
    checks = run_checks(spark, model, marts)
    counts = None
    for name in CHECK_NAMES:
        c = checks[name].agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"),
                                                                           "violations")
        counts = c if counts is None else counts.unionByName(c)
    return dict(map(tuple, counts.collect()))


def build_marts(spark: SparkSession, model: Model, out: str, age: DataFrame | None = None) -> DataFrame:
    """Builds, checks and (only if every check passes) publishes the marts.

    Returns one row per check: check_name, violations, passed, published.
    ``age``, the ``source_freshness`` of the run log, is logged and never blocks.
    """
    if age is not None:
        log.info("source freshness: %s", age.first().asDict())
    marts = staged_marts(spark, model)
    found = violations(spark, model, marts)
    published = not any(found.values())
    if published:
        export_marts(spark, marts, out).collect()
    result = [(name, found[name], found[name] == 0, published) for name in CHECK_NAMES]
    return spark.createDataFrame(result, "check_name string, violations bigint, passed boolean, published boolean")


def changed_mart_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that were added to a mart, changed in it or removed from it, whole and with ``change``.

    Rows pair up by the mart's key, nulls equal; a new load stamp alone is no
    change.  A removed row is given as it was.  Where rows repeat a key, the
    greatest of them stands for all.  Both sides are read twice: first keys
    whose rows are all alike drop out by two hashes of each row, so that whole
    rows are shuffled only for the few keys that are left.
    """
    key, columns = schemas.MART_KEYS[name], schemas.struct(schemas.MART_CONTRACTS[name]).fieldNames()
    compared = [c for c in columns if c != "_loaded_at"]
    # hashes pass over nulls, so where the nulls are is hashed too
    content = [*compared, *[F.isnull(c) for c in compared]]
    marks = [F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(name), *content).alias("_b")]
    marked = before.select(*key, F.lit(0).alias("_side"), *marks).unionByName(after.select(*key, F.lit(1).alias("_side"), *marks))
    spread = [F.min(c) != F.max(c) for c in ("_a", "_b", "_side")]
    left = marked.groupBy(*key).agg(*[s.alias(c) for s, c in zip(spread, ("_a", "_b", "_side"))]).where("_a or _b or not _side")
    left = left.select(*[F.col(c).alias(f"_{c}") for c in key])
    before, after = [side.join(left, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_semi") for side in (before, after)]
    row = F.struct(*compared, *[c for c in columns if c == "_loaded_at"])
    sides = before.select(*key, row.alias("old"), F.lit(None).alias("new")).unionByName(after.select(*key, F.lit(None).alias("old"), row.alias("new")))
    pairs = sides.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    same = F.struct(*[F.col(f"old.{c}") for c in compared]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in compared]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return (pairs.select(change.alias("change"), F.coalesce("new", "old").alias("row")).where("change is not null")
            .select("change", *[F.col(f"row.{c}") for c in columns]))


def mart_changes(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes each mart's changed rows to ``<out>/<name>`` and returns the keys of all of them.

    A reader deletes the keys listed for a mart and then adds its rows that were not removed.
    """
    feed = None
    for name in schemas.MART_NAMES:
        path = f"{out.rstrip('/')}/{name}"
        changed_mart_rows(name, before[name], after[name]).write.parquet(path)
        keys = spark.read.parquet(path).select(F.lit(name).alias("mart"), "change", *schemas.MART_KEYS[name])
        feed = keys if feed is None else feed.unionByName(keys, allowMissingColumns=True)
    return feed.select("mart", "change", "competition_code", "season_id", "team_id", "match_id", "is_home", "matchday", "date_day")
