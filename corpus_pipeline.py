"""From raw documents to token ids: language filter, deduplication, mixing and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table
from llm import bpe, language, mixing, repeated_passages, shingle_join
from llm.common import stage

# Bytes of the shortest passage that may not repeat: about 40 words.
PASSAGE = 240


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; a missing ``lang`` is filled in."""
    found = language.identify(docs, language.learn(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    filled = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[filled if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.keep_first(docs, width=5, num=4, den=5)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with others or repeat themselves."""
    left = repeated_passages.remove_repeats(docs, PASSAGE)
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))}
    return left.select(*[(changed[c] if c in changed else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def balanced_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of smaller languages repeated until the languages' token shares match the targets; none is dropped."""
    mixed = mixing.mix(docs, mixing.known_languages(docs))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, bpe.model_text()).select("row.doc_id", "row.lang", "row.source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("mixing", balanced_languages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``; each starts from what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs
