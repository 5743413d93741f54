"""Versions of stored matches and the ledger of their seasons, from the matches first given and the changes that loads made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelake import schemas
from fixturelake.functions.match import has_result
from fixturelake.operators import staging

HISTORY_COLUMNS = ["match_id", "version", "valid_from", "valid_to", "ended_by", "competition_code", "season_id",
                   "kickoff_utc", "status", "matchday", "winner", "home_score_ft", "away_score_ft"]


def match_history(given: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each match with the time it held, numbered from 1.

    ``given`` are the raw matches before the first load, ``changes`` the logged
    changes of all loads.  A change ends one version and starts the next, a
    deletion only ends one, and a match that returns starts a new one.  The
    window per match is as long as its number of changes.
    """
    payload = ["match_id", "competition_code", "payload", "_source_file", "_loaded_at"]
    first = given.select(*payload, F.lit(0).alias("load"), F.col("_loaded_at").alias("at"), F.lit("new").alias("change"))
    stamp = F.to_timestamp_ntz(F.concat(F.col("drop_date").cast("string"), F.lit(" 04:00:00")))
    later = changes.where("table_name = 'raw_matches'").select(*payload, F.lit(1).alias("load"), stamp.alias("at"), "change")
    # typed before the window, so that no payload is shuffled or sorted
    values = [c for c in HISTORY_COLUMNS if c not in ("version", "valid_from", "valid_to", "ended_by")]
    typed = staging.stg_matches(first.unionByName(later), keep=("load", "at", "change")).select("load", "at", "change", *values)
    order = Window.partitionBy("match_id").orderBy("load", "at")
    after = F.lead("change").over(order)
    events = typed.select(
        "*", F.lead("at").over(order).alias("valid_to"),
        F.when(after == "deleted", "deleted").when(after.isNotNull(), "changed").alias("ended_by"))
    versions = events.where("change <> 'deleted'").withColumn("version", F.row_number().over(order))
    return versions.withColumnRenamed("at", "valid_from").select(*HISTORY_COLUMNS)


def season_moves(changes: DataFrame) -> DataFrame:
    """The seasons in which each batch added, replaced or removed matches, with the number of each.

    A match that moves to another season is removed from the one and added to the other.
    """
    change = F.col("change")
    new, old = ("competition_code", "season_id"), ("old_competition_code", "old_season_id")
    stays = (change == "changed") & F.col(new[0]).eqNullSafe(F.col(old[0])) & F.col(new[1]).eqNullSafe(F.col(old[1]))

    def entry(season, move, applies):
        return F.when(applies, F.struct(F.col(season[0]).alias("competition_code"), F.col(season[1]).alias("season_id"), F.lit(move).alias("move")))

    moves = F.array(entry(new, "changed", stays), entry(new, "added", (change != "deleted") & ~stays), entry(old, "removed", (change != "new") & ~stays))
    return (changes.where("table_name = 'raw_matches'").select("batch", "drop_date", F.inline(F.array_compact(moves)))
            .groupBy("batch", "drop_date", "competition_code", "season_id").agg(*[F.count_if(F.col("move") == m).alias(m) for m in ("added", "changed", "removed")]))


def season_totals(matches: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Matches, league results and newest load stamp of each season, and of further columns; ``matches`` carry ``_season_id``."""
    typed = staging.stg_matches(matches, keep=("_season_id", *by))
    counted = (F.col("stage") == "REGULAR_SEASON") & has_result(F.col("status"))
    return typed.groupBy("competition_code", F.col("_season_id").alias("season_id"), *by).agg(
        F.count("*").alias("n_matches"), F.count_if(counted).alias("n_results"), F.max("_loaded_at").alias("newest_loaded_at"))


def of_seasons(matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """The stored matches of the given seasons, found without parsing a payload; a missing season id is a season too."""
    wanted = seasons.select(F.col("competition_code").alias("_code"), F.col("season_id").alias("_season"))
    return matches.join(wanted, (F.col("competition_code") == F.col("_code")) & F.col("_season_id").eqNullSafe(F.col("_season")), "left_semi")


def first_seasons(matches: DataFrame) -> DataFrame:
    """Ledger rows of the matches that a store begins with."""
    none = [F.lit(0).cast("bigint").alias(c) for c in ("added", "changed", "removed")]
    rows = season_totals(matches).select("*", F.lit(None).cast("date").alias("drop_date"), *none)
    return rows.select(*schemas.struct(schemas.SEASONS).fieldNames())


def seasons_after(changes: DataFrame, given: DataFrame) -> DataFrame:
    """Ledger rows of the batches that made ``changes``: those of each season, and how it stood after the batch.

    ``given`` are the stored matches before them.  Only matches of the seasons
    that a batch touched are parsed, each version once.
    """
    moves = season_moves(changes)
    made = changes.where("table_name = 'raw_matches'")
    raw = ["match_id", "competition_code", "payload", "_source_file", "_loaded_at", "_season_id"]
    until = F.lead("batch").over(Window.partitionBy("match_id").orderBy("batch"))
    later = made.withColumn("until", until).where("change <> 'deleted'").withColumn("_season_id", F.col("season_id")).select(*raw, F.col("batch").alias("since"), "until")
    ends = made.groupBy("match_id").agg(F.min("batch").alias("until"))
    first = of_seasons(given, moves).join(ends, "match_id", "left").select(*raw, F.lit(-1).cast("bigint").alias("since"), "until")
    m, t = moves.alias("m"), season_totals(first.unionByName(later), ("since", "until")).alias("t")
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"t.{k}")) for k in ("competition_code", "season_id")]
    held = (F.col("since") <= F.col("batch")) & (F.col("until").isNull() | (F.col("batch") < F.col("until")))
    return m.join(t, [*same, held], "left").groupBy("m.batch", *[f"m.{c}" for c in ("drop_date", "competition_code", "season_id", "added", "changed", "removed")]).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_matches", "n_results")], F.max("newest_loaded_at").alias("newest_loaded_at"))
