"""Landed provider responses: one row per file, with the name split up.

Files are named ``CODE_ENDPOINT[_YEAR].json`` below a drop folder
``landing/DATE/BATCH/[divN/]``.  They are read whole (``wholetext``), so a
body may span many lines.  Spark's file scan skips zero-byte files, so the
file index listing is anti-joined with the rows read to report those as
empty bodies.

The same rows can also be derived from a table of landings
(``landed_responses``), keeping for each path the body landed last.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENDPOINTS = ("teams", "matches", "standings")
FILE_NAME = r"^([^/_]+)_(teams|matches|standings)(?:_([0-9]{4}))?\.json$"
DROP_DATE = r"(?:^|/)landing/([^/]+)/"

RESPONSE_COLUMNS = ["path", "drop_date", "competition_code", "endpoint", "season_year", "body", "is_empty"]


def file_path(uri: str) -> str:
    """The plain path of a file as Spark reports it: without scheme and host, and decoded."""
    return unquote(re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", uri))


def file_path_column(uri: Column) -> Column:
    """``file_path`` for a column."""
    plain = F.regexp_replace(uri, r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))


def root_path(spark: SparkSession, root: str) -> str:
    """The full path of a folder, however the caller spells it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")


def with_name_parts(df: DataFrame) -> DataFrame:
    """Adds drop date, code, endpoint and season year; drops files of other names."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return (df.withColumn("_name", name)
            .where(F.col("_name").rlike(FILE_NAME))
            .select(
                "path",
                F.regexp_extract("path", DROP_DATE, 1).try_cast("date").alias("drop_date"),
                F.regexp_extract("_name", FILE_NAME, 1).alias("competition_code"),
                F.regexp_extract("_name", FILE_NAME, 2).alias("endpoint"),
                F.when(F.regexp_extract("_name", FILE_NAME, 3) != "",
                       F.regexp_extract("_name", FILE_NAME, 3).cast("int")).alias("season_year"),
                "body",
                (F.length("body") == 0).alias("is_empty"),
            ))


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every response file under ``root``; ``path`` is relative to it."""
    base = root_path(spark, root)
    text = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    read = text.select(F.regexp_extract(file_path_column(F.col("_metadata.file_path")), "^" + re.escape(base) + r"/(.*)$", 1).alias("path"),
                       F.col("value").alias("body"))
    listed = [file_path(p) for p in text.inputFiles()]
    listed_rel = [p[len(base) + 1:] for p in listed if p.startswith(base + "/")]
    all_files = spark.createDataFrame([(p,) for p in listed_rel], "path string")
    empty = all_files.join(read, "path", "left_anti").select("path", F.lit("").alias("body"))
    return with_name_parts(read.unionByName(empty))


def dealt_by_path(responses: DataFrame) -> DataFrame:
    """The same rows, spread by path over all cores.

    Bodies pack to a small part of their size, so by the packed size Spark would
    leave them all to a few tasks, which then parse them.
    """
    return responses.repartition(4 * responses.sparkSession.sparkContext.defaultParallelism, "path")


def landed_responses(responses: DataFrame) -> DataFrame:
    """The landing table as files would show it: per path, the body landed
    last (then the highest response id)."""
    w = Window.partitionBy("path").orderBy(F.desc("landed_at"), F.desc("response_id"))
    last = (dealt_by_path(responses)
            .select("path", "body", "landed_at", "response_id", F.row_number().over(w).alias("_rn"))
            .where(F.col("_rn") == 1).select("path", "body"))
    return with_name_parts(last)


def read_competitions(spark: SparkSession, path: str) -> DataFrame:
    """The competition scope list from a headed CSV, both columns as text."""
    return (spark.read.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("multiLine", "true")
            .schema("competition_code string, competition_name string").csv(path))
