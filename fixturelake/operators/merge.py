"""Change-only merging of incoming raw rows into stored state.

Rows are compared by a canonical form of their payload that ignores key
order, white space, escape style and the fields the provider rewrites on
every response.  Only stored rows whose key appears in the batch are parsed,
because the key filter (a semi join) runs before the canonical projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelake.functions import json as J

# Fields the provider rewrites on every response; they never count as a change.
VOLATILE_TOP = {"team": ("lastUpdated",), "match": ("lastUpdated",), "standing": ()}
VOLATILE_NESTED = {"team": {}, "match": {"season": ("currentMatchday",)}, "standing": {}}

KEYS = {
    "team": ["team_id"],
    "match": ["match_id"],
    "standing": ["competition_code", "season_id", "team_id", "matchday", "standing_type"],
}
# Non-key columns compared besides the payload.
COMPARED = {"team": ["competition_code"], "match": ["competition_code"], "standing": ["stage", "group_name"]}
# Order that decides which of several incoming rows of one key wins: the last.
ORDER = {"team": ["path", "position"], "match": ["path", "position"], "standing": ["path", "entry", "line"]}
STORED_COLUMNS = {
    "team": ["team_id", "competition_code", "payload", "_source_file", "_loaded_at"],
    "match": ["match_id", "competition_code", "payload", "_source_file", "_loaded_at"],
    "standing": ["competition_code", "season_id", "team_id", "matchday", "standing_type", "stage", "group_name",
                 "payload", "_source_file", "_loaded_at"],
}


def canonical_payload(payload: F.Column, entity: str) -> F.Column:
    """Canonical JSON text of a payload without its volatile fields."""
    v = J.parse_exact(payload)
    top, nested = VOLATILE_TOP[entity], VOLATILE_NESTED[entity]
    if top or nested:
        v = J.without_volatile(v, top, nested)
    return J.canonical(v)


def with_digest(rows: DataFrame, entity: str) -> DataFrame:
    """Adds ``_canon``, a SHA-256 that is equal for payloads with the same canonical form, and stands for them in comparisons.

    Each step has a column of its own, so that Spark parses a payload once.  Any
    fixed order of keys will do here, so the text isn't sorted by code point.
    """
    top, nested = VOLATILE_TOP[entity], VOLATILE_NESTED[entity]
    rows = rows.withColumn("_canon", J.parse_exact("payload"))
    if top or nested:
        rows = rows.withColumn("_canon", J.without_volatile(F.col("_canon"), top, nested))
    return rows.withColumn("_canon", F.unhex(F.sha2(F.to_json("_canon"), 256)))


def canonical_payloads(raw_matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """(entity, id, canonical) for every stored match and team."""
    m = raw_matches.select(F.lit("match").alias("entity"), F.col("match_id").alias("id"),
                           canonical_payload(F.col("payload"), "match").alias("canonical"))
    t = raw_teams.select(F.lit("team").alias("entity"), F.col("team_id").alias("id"),
                         canonical_payload(F.col("payload"), "team").alias("canonical"))
    return m.unionByName(t)


def latest_incoming(rows: DataFrame, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One incoming row per key (keys with a NULL part are dropped): the last
    by path, then position.  ``extra`` columns of that row are kept too.

    ``max_by`` is a partial aggregate, so repeated keys are combined before
    the shuffle.
    """
    key = KEYS[entity]
    cols = [*STORED_COLUMNS[entity], *extra]
    keyed = rows
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    rest = [c for c in cols if c not in key]
    agg = keyed.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*ORDER[entity])).alias("_r"))
    return agg.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*cols)


def changed_rows(stored: DataFrame, incoming: DataFrame, entity: str) -> DataFrame:
    """Incoming rows that are new, or differ from stored in a compared column
    or in canonical payload; with ``change`` 'new' or 'changed'.

    ``incoming`` holds one row per key (``latest_incoming``).
    """
    key = KEYS[entity]
    compared = COMPARED[entity]
    inc = incoming.withColumn("_canon", canonical_payload(F.col("payload"), entity)).alias("i")
    st = (stored.join(incoming.select(*key), key, "left_semi")
          .select(*key, *compared, canonical_payload(F.col("payload"), entity).alias("_canon")))
    s = st.alias("s")
    same = [F.col(f"i.{k}") == F.col(f"s.{k}") for k in key]
    same += [F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*compared, "_canon"]]
    differing = inc.join(s, same, "left_anti")
    seen = st.select(*key).distinct().withColumn("_seen", F.lit(True))
    return (differing.join(seen, key, "left")
            .withColumn("change", F.when(F.col("_seen").isNull(), "new").otherwise("changed"))
            .select(*incoming.columns, "change"))


def stale_matches(stored: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Stored matches of a season a response covers that the response no longer lists.

    ``incoming_rows`` are exploded match rows (path, match_id, competition
    code, season_id).  A response covers the distinct non-null season ids of
    its elements, for the competition in its file name.  A stored
    ``_season_id`` column, when present, saves parsing the stored payloads.
    """
    covered = (incoming_rows.where(F.col("season_id").isNotNull())
               .select("path", "competition_code", "season_id").distinct())
    codes = covered.select("competition_code").distinct()
    season = (F.col("_season_id") if "_season_id" in stored.columns
              else J.get(J.parse(F.col("payload")), "$.season.id", "bigint"))
    candidates = (stored.join(codes, "competition_code", "left_semi")
                  .select("match_id", "competition_code", season.alias("season_id")))
    listed = incoming_rows.where(F.col("match_id").isNotNull()).select("path", "match_id").distinct()
    return (candidates.join(covered, ["competition_code", "season_id"])
            .join(listed, ["path", "match_id"], "left_anti")
            .select("path", "match_id", "competition_code", "season_id"))


def covered_seasons(rows: DataFrame) -> DataFrame:
    """(batch, drop_date, path, competition_code, season_id) of the seasons that each response covers."""
    kept = [c for c in ("drop_date",) if c in rows.columns]
    return rows.where(F.col("season_id").isNotNull()).select("batch", *kept, "path", "competition_code", "season_id").distinct()


def match_spans(stored: DataFrame, listed: DataFrame, covered: DataFrame) -> DataFrame:
    """When each match was stored in which season: after batch ``since``, until batch ``until`` listed or deleted it.

    All batches of ``listed`` and ``covered`` are taken as accepted.  A batch
    deletes a match when it covers its season and doesn't list it.  Stored
    matches start at -1, ``until`` is NULL while nothing happens to a match, and
    ``deleted`` tells how a span ended.
    """
    season = ["competition_code", "season_id"]
    given = stored.select("match_id", "competition_code", F.col("_season_id").alias("season_id"), F.lit(-1).cast("bigint").alias("since"))
    seen = (listed.where("match_id is not null").groupBy("match_id", F.col("batch").alias("since"))
            .agg(F.max_by(F.struct(*season), F.struct("path", "position")).alias("_s")).select("match_id", "_s.*", "since"))
    following = F.lead("since").over(Window.partitionBy("match_id").orderBy("since"))
    spans = given.unionByName(seen).withColumn("_next", following)
    at = covered.groupBy(*season).agg(F.collect_set("batch").alias("_covered"))
    gone = F.array_min(F.filter("_covered", lambda b: (b > F.col("since")) & (F.col("_next").isNull() | (b < F.col("_next")))))
    return (spans.join(at, season, "left").withColumn("_gone", gone)
            .select("match_id", *season, "since", F.coalesce("_gone", "_next").alias("until"), F.col("_gone").isNotNull().alias("deleted")))


def removed_matches(stored: DataFrame, listed: DataFrame, covered: DataFrame) -> DataFrame:
    """The deletions that the given batches make, each with the last response that leaves the match out."""
    gone = match_spans(stored, listed, covered).where("deleted").withColumnRenamed("until", "batch")
    by = covered.groupBy("batch", "competition_code", "season_id").agg(F.max("path").alias("path"), F.first("drop_date").alias("drop_date"))
    return gone.join(by, ["batch", "competition_code", "season_id"]).select("match_id", "competition_code", "season_id", "batch", "path", "drop_date")


def changes_in_order(stored: DataFrame, rows: DataFrame, entity: str, removed: DataFrame | None = None) -> DataFrame:
    """The rows of several batches that are new, or differ from what their key held before, and the deletions.

    ``rows`` have their ``batch``.  ``is_last`` marks the last change of a key.
    Stored rows take part with a digest instead of their payload.
    """
    key, compared = KEYS[entity], COMPARED[entity]
    season = {"match": F.col("_season_id"), "standing": F.col("season_id")}.get(entity, F.lit(None).cast("bigint"))
    keyed = rows
    for k in key:
        keyed = keyed.where(F.col(k).isNotNull())
    rest = [c for c in dict.fromkeys([*STORED_COLUMNS[entity], *(["season_id"] if entity == "match" else []), "path", "drop_date"]) if c not in key]
    incoming = with_digest(keyed.groupBy(*key, "batch").agg(F.max_by(F.struct(*rest), F.struct(*ORDER[entity])).alias("_r"))
                           .select(*key, "batch", *[F.col(f"_r.{c}").alias(c) for c in rest]), entity)

    def content(canon: F.Column) -> F.Column:
        return F.struct(*compared, canon.alias("canon"))

    # a key that is stored several times is unchanged if one of its rows is the same
    before = (with_digest(stored.join(keyed.select(*key).distinct(), key, "left_semi"), entity).withColumn("_season", season)
              .groupBy(*key).agg(F.collect_set(content(F.col("_canon"))).alias("_held"), F.first(F.struct(F.col("competition_code").alias("code"), F.col("_season").alias("season"))).alias("_place"))
              .select(*key, F.lit(-1).cast("bigint").alias("batch"), "_held", "_place"))
    place = F.struct(F.col("competition_code").alias("code"), (F.lit(None).cast("bigint") if entity == "team" else F.col("season_id")).alias("season"))
    events = before.unionByName(incoming.withColumn("_held", F.array(content(F.col("_canon")))).withColumn("_place", place), allowMissingColumns=True)
    if removed is not None:
        events = events.unionByName(removed.withColumn("_place", place), allowMissingColumns=True)
    order = Window.partitionBy(*key).orderBy("batch")
    held = F.lag("_held").over(order)
    change = (F.when(F.col("batch") < 0, None).when(F.col("_held").isNull(), "deleted").when(held.isNull(), "new")
              .when(~F.array_contains(held, F.col("_held")[0]), "changed"))
    old = F.when(F.col("_held").isNull(), F.col("_place")).when(held.isNotNull(), F.lag("_place").over(order))
    changed = events.withColumn("change", change).withColumn("_old", old).where("change is not null")
    return changed.select("*", F.col("_old.code").alias("old_competition_code"), F.col("_old.season").alias("old_season_id"),
                          F.lead("batch").over(order).isNull().alias("is_last")).drop("_held", "_place", "_old", "_canon")


DELETE_LIMIT = 5


def guard_deletes(responses: DataFrame, stale: DataFrame, limit: int = DELETE_LIMIT) -> DataFrame:
    """(path, competition_code, n_stale, refused) per matches response; more than
    ``limit`` deletes refuses it, exactly ``limit`` is allowed."""
    counts = stale.groupBy("path").agg(F.count(F.lit(1)).alias("n_stale"))
    return (responses.select("path", "competition_code").join(counts, "path", "left")
            .select("path", "competition_code", F.coalesce("n_stale", F.lit(0)).cast("bigint").alias("n_stale"))
            .withColumn("refused", F.col("n_stale") > limit))


def upsert(stored: DataFrame, changed: DataFrame, entity: str, deleted_keys: DataFrame | None = None) -> DataFrame:
    """Type 1 upsert: stored rows of unchanged keys stay exactly as stored;
    changed keys take the incoming row; ``deleted_keys`` are removed."""
    key = KEYS[entity]
    cols = STORED_COLUMNS[entity]
    extra = [c for c in stored.columns if c not in cols and c in changed.columns]
    kept = stored.join(changed.select(*key), key, "left_anti")
    if deleted_keys is not None:
        kept = kept.join(deleted_keys.select(*key), key, "left_anti")
    return kept.select(*cols, *extra).unionByName(changed.select(*cols, *extra))
