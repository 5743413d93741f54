"""Mixing documents of several domains to target weights.

A document need not belong to one domain: a naive Bayes classifier over common
words, learnt from a labelled table, gives it a share in each.  Then every
document gets a rate, how many times it should occur, so that the tokens
expected of each domain match the targets.  The rates solve a least squares
problem with a lower bound by projected gradient steps.  A step needs only the
totals by domain, which one aggregation gives, so nothing else leaves the cluster.

All of it runs on DataFrame functions.
"""

from __future__ import annotations

import warnings
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelake.sources.tables import read_table

from llm.common import held_out, row_key, stage, training_sample

VOCABULARY = 2000
STEPS = 60
CLOSE = 1e-3
_START = "\n"  # stands before each text's words; no word holds a line end
# Characters of scripts that are written without spaces: Thai to Tibetan, Burmese, Khmer, kana and ideographs.
_UNSPACED = "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff])"


def _words(text: str) -> Column:
    """The words of a text; in scripts without spaces each character is one."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _UNSPACED, " $1 ")
    return F.filter(F.split(F.translate(spaced, "\n", " "), " "), lambda w: w != "")


def word_weights(sample: DataFrame, domains: list[str]) -> DataFrame:
    """Log probabilities (word, w0, w1, ...) of the VOCABULARY most common words by domain, from text and label.

    The row of the start mark holds the log share of each domain in the sample.
    """
    words = sample.select("label", F.explode(_words("text")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *[F.count_if(F.col("label") == d).alias(f"w{i}") for i, d in enumerate(domains)])
    common = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).drop("n")
    totals = common.agg(*[F.sum(f"w{i}").alias(f"t{i}") for i in range(len(domains))])
    weights = common.crossJoin(F.broadcast(totals)).select("word", *[F.log((F.col(f"w{i}") + 0.5) / (F.col(f"t{i}") + VOCABULARY / 2)).alias(f"w{i}") for i in range(len(domains))])
    start = sample.agg(*[F.log((F.count_if(F.col("label") == d) + 0.5) / F.count("*")).alias(f"w{i}") for i, d in enumerate(domains)])
    return weights.union(start.select(F.lit(_START), *start.columns))


def posteriors(docs: DataFrame, weights: DataFrame, domains: list[str]) -> DataFrame:
    """(k1, k2, tokens, p0, p1, ...): each different row of ``docs`` (doc_id, text) with its share in each domain."""
    text = F.col("text").cast("string")
    rows = docs.select(*row_key("doc_id", "text"), text.alias("text")).withColumn("words", _words("text"))
    rows = rows.select("k1", "k2", F.size("words").cast("long").alias("tokens"), F.explode(F.concat(F.array(F.lit(_START)), "words")).alias("word"))
    # the vocabulary has VOCABULARY rows at most, whatever the corpus
    sums = rows.join(F.broadcast(weights), "word").groupBy("k1", "k2", "tokens").agg(
        F.count_if(F.col("word") == _START).alias("given"), *[F.sum(f"w{i}").alias(f"s{i}") for i in range(len(domains))])
    highest = F.greatest(*[F.col(f"s{i}") for i in range(len(domains))], F.lit(float("-inf")))
    # a row given several times has that many times the evidence
    odds = [F.exp((F.col(f"s{i}") - highest) / F.col("given")) for i in range(len(domains))]
    return sums.select("k1", "k2", "tokens", (F.col("tokens") * F.col("given")).alias("weight"), *[(o / reduce(add, odds)).alias(f"p{i}") for i, o in enumerate(odds)])


def fit_rates(shares: DataFrame, targets: list[float], least: float) -> Column:
    """The rate of each row of ``shares`` so that expected tokens by domain match ``targets``.

    Rates start from 1 and never fall under ``least``.  Each step lowers a rate by
    the excess of the row's domains, relative to their size, and projects it.
    Targets that are still missed after the last step are named in a warning.
    """
    domains = range(len(targets))
    rate = F.lit(1.0)
    sizes = None
    for _ in range(STEPS):
        row = shares.agg(*[F.sum(F.col("weight") * F.col(f"p{i}") * rate).alias(f"t{i}") for i in domains]).first()
        totals = [t or 0.0 for t in row]
        sizes = sizes or totals
        excess = [(t - goal) / n if n else 0.0 for t, goal, n in zip(totals, targets, sizes)]
        if all(abs(t - goal) <= CLOSE * goal for t, goal, n in zip(totals, targets, sizes) if n):
            break
        gap = max(abs(t - goal) / goal for t, goal, n in zip(totals, targets, sizes) if n and goal) if any(targets) else 0.0
        rate = F.greatest(F.lit(float(least)), rate - reduce(add, [F.col(f"p{i}") * e for i, e in enumerate(excess)]))
    else:
        warnings.warn(f"after {STEPS} steps a domain still had {gap:.1%} more or less than its target", stacklevel=2)
    return rate


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.7, least: float = 1.0, per_domain: int = 1000) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with domain, rate and copies.

    ``labels`` (doc_id, domain) names the domain of some documents; at most
    ``per_domain`` of each are learnt from.  ``weights`` are the wanted shares of
    tokens by domain; without them a domain of size n weighs n ** smoothing.
    With ``least`` = 1 nothing is dropped: the total grows until no domain has
    to shrink.  With 0 the total stays as it is.  ``copies`` rounds the rate up or
    down by a hash of the row, so that copies match the rates on average.
    Null and empty texts take the domains' shares in the labels.  Without any
    label the domain is null, and each row stays once.
    """
    sample = training_sample(docs, labels.withColumn("domain", F.col("domain").cast("string")), "domain", per_domain)
    domains = sorted(r.label for r in sample.select("label").distinct().collect())
    packed = docs.select(*row_key("doc_id", "text"), F.struct("*").alias("row"))
    if not domains:
        return packed.select("row", F.lit(None).cast("string").alias("domain"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    shares = stage(posteriors(docs, stage(word_weights(sample, domains), "word-weights"), domains), "domain-shares")
    sizes = [t or 0.0 for t in shares.agg(*[F.sum(F.col("weight") * F.col(f"p{i}")) for i in range(len(domains))]).first()]
    wanted = [weights.get(d, 0.0) if weights else n ** smoothing for d, n in zip(domains, sizes)]
    total = max((n / w * sum(wanted) for n, w in zip(sizes, wanted) if w), default=0.0) if least else sum(sizes)
    rate = fit_rates(shares, [total * w / sum(wanted) for w in wanted], least)
    likeliest = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("p"), F.lit(d).alias("d")) for i, d in enumerate(domains)])).getField("d")
    rated = shares.select("k1", "k2", likeliest.alias("domain"), rate.alias("rate"))
    luck = F.pmod(F.xxhash64("k1", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return packed.join(rated, ["k1", "k2"]).select("row", "domain", "rate", F.floor(F.col("rate") + luck).cast("int").alias("copies"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur so that small languages weigh more than they do."""
    docs = read_table(spark, folder, "documents")
    mixed = mix(docs.select("doc_id", "text"), known_languages(docs))
    return mixed.select("row.doc_id", "domain", "rate", "copies")


def known_languages(docs: DataFrame) -> DataFrame:
    """The language column as a labelled table, without the documents held back for testing."""
    return docs.where(~held_out()).select("doc_id", F.col("lang").alias("domain"))
