"""Checking and flattening landed responses into raw rows.

Bodies are parsed once into a variant (repeated keys keep their last value,
see ``session.prepare``).  Validation names the first failing rule per
response; flattening explodes the element arrays with ``posexplode`` and
writes each element as canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelake.functions import json as J

ARRAY_PATH = {"teams": "$.teams", "matches": "$.matches", "standings": "$.standings"}
COUNT_PATH = {"teams": "$.count", "matches": "$.resultSet.count"}


def parsed(responses: DataFrame) -> DataFrame:
    """Adds the parsed body ``_v`` (NULL when empty or unreadable), unless it is there."""
    return responses if "_v" in responses.columns else responses.withColumn("_v", J.parse_document("body"))


def problem_column(endpoint: str) -> F.Column:
    """The first failing rule for a response of ``endpoint``, or NULL."""
    v = F.col("_v")
    arr = J.get_array(v, ARRAY_PATH[endpoint])
    rule = F.when(v.isNull(), "unreadable").when(arr.isNull(), "not_a_list")
    if endpoint == "standings":
        sid = J.get_variant(v, "$.season.id")
        return rule.when(sid.isNull() | J.is_json_null(sid) | (J.number(sid) == 0), "no_season_id")
    count = J.get_variant(v, COUNT_PATH[endpoint])
    no_id = F.exists(arr, lambda e: J.get_variant(e, "$.id").isNull())
    return (rule.when(F.size(arr) == 0, "empty")
            .when(count.isNotNull() & ~J.is_json_null(count) & ~J.number(count).eqNullSafe(F.size(arr)), "count_mismatch")
            .when(no_id, "missing_id"))


def validate(responses: DataFrame, endpoint: str) -> DataFrame:
    """(path, competition_code, problem, valid) for each response of ``endpoint``."""
    p = problem_column(endpoint)
    return (parsed(responses.where(F.col("endpoint") == endpoint))
            .select("path", "competition_code", p.alias("problem"))
            .withColumn("valid", F.col("problem").isNull()))


def null_id_column(endpoint: str) -> F.Column:
    """True when a teams or matches element carries ``"id": null``."""
    if endpoint == "standings":
        return F.lit(False)
    arr = J.get_array(F.col("_v"), ARRAY_PATH[endpoint])
    return F.coalesce(F.exists(arr, lambda e: J.is_json_null(J.get_variant(e, "$.id"))), F.lit(False))


def file_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def stamp(loaded_at) -> F.Column:
    """The audit stamp: a given timestamp, or a column such as the batch time."""
    c = loaded_at if isinstance(loaded_at, F.Column) else F.lit(loaded_at)
    return c.cast("timestamp_ntz")


def explode_teams(valid: DataFrame, loaded_at) -> DataFrame:
    """One raw row per team element of valid teams responses."""
    p = parsed(valid.where(F.col("endpoint") == "teams"))
    rows = p.select("path", "competition_code", stamp(loaded_at).alias("_loaded_at"),
                    F.posexplode(J.get_array(F.col("_v"), "$.teams")).alias("position", "e"))
    return rows.select("path", F.col("position").cast("int"),
                       J.whole_number(F.col("e"), "$.id", "bigint").alias("team_id"), "competition_code",
                       J.canonical(F.col("e")).alias("payload"),
                       file_name(F.col("path")).alias("_source_file"),
                       "_loaded_at")


def explode_matches(valid: DataFrame, loaded_at) -> DataFrame:
    """One raw row per match element; the competition comes from the file name."""
    p = parsed(valid.where(F.col("endpoint") == "matches"))
    rows = p.select("path", "competition_code", stamp(loaded_at).alias("_loaded_at"),
                    F.posexplode(J.get_array(F.col("_v"), "$.matches")).alias("position", "e"))
    e = F.col("e")
    return rows.select("path", F.col("position").cast("int"), J.whole_number(e, "$.id", "bigint").alias("match_id"),
                       "competition_code", J.whole_number(e, "$.season.id", "bigint").alias("season_id"),
                       J.canonical(e).alias("payload"), file_name(F.col("path")).alias("_source_file"),
                       "_loaded_at")


STANDINGS_LINE_COLUMNS = ["path", "entry", "line", "competition_code", "season_id", "team_id", "matchday",
                          "standing_type", "stage", "group_name", "payload", "_source_file", "_loaded_at"]


def standings_lines(valid: DataFrame, loaded_at) -> DataFrame:
    """Every line of ``standings[].table[]``, with ``_keep`` false for lines
    lacking a team id or whose entry lacks a type."""
    p = parsed(valid.where(F.col("endpoint") == "standings"))
    v = F.col("_v")
    entries = p.select("path", "competition_code", stamp(loaded_at).alias("_loaded_at"),
                       J.whole_number(v, "$.season.id", "bigint").alias("season_id"),
                       F.coalesce(J.whole_number(v, "$.season.currentMatchday", "int"), F.lit(0)).alias("matchday"),
                       F.posexplode(J.get_array(v, "$.standings")).alias("entry", "st"))
    st = F.col("st")
    lines = entries.select("*", F.posexplode(J.get_array(st, "$.table")).alias("line", "ln"))
    ln = F.col("ln")
    out = lines.select(
        "path", F.col("entry").cast("int"), F.col("line").cast("int"), "competition_code", "season_id",
        J.whole_number(ln, "$.team.id", "bigint").alias("team_id"), "matchday",
        J.get(st, "$.type", "string").alias("standing_type"),
        J.get(st, "$.stage", "string").alias("stage"),
        J.get(st, "$.group", "string").alias("group_name"),
        J.canonical(ln).alias("payload"), file_name(F.col("path")).alias("_source_file"),
        "_loaded_at")
    return out.withColumn("_keep", F.col("team_id").isNotNull() & F.col("standing_type").isNotNull())


def explode_standings(valid: DataFrame, loaded_at) -> DataFrame:
    """One raw row per kept table line."""
    return standings_lines(valid, loaded_at).where("_keep").select(*STANDINGS_LINE_COLUMNS)


def skipped_standings_lines(valid: DataFrame, loaded_at=None) -> DataFrame:
    """(path, n_skipped): lines left out per standings response."""
    lines = standings_lines(valid, loaded_at)
    return lines.groupBy("path").agg(F.count_if(~F.col("_keep")).alias("n_skipped"))
