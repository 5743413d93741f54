"""The raw layer on disk: a batch becomes visible as a whole or not at all.

Each raw table is partitioned by ``competition_code``.  A batch writes the
competitions it touches to new folders, and appends its run-log row, its
changes and its report to logs, also in folders of their own.  None of them is
read until one small state file, written last and in one step, names the
folders that every table consists of.  A load that stops earlier leaves the
state before it, with some folders that nothing refers to.

States are kept, so the one before any drop date can be taken up again.  Folder
names come from the listing of what Spark has written.  Writes use the
``rebalance`` hint on the partition column: adaptive execution splits a
competition that holds a large share of the rows over several tasks and files.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fixturelake import schemas, session
from fixturelake.functions import json as J
from fixturelake.operators import history

PARTITION = "competition_code"
RAW_TABLES = ("raw_teams", "raw_matches", "raw_standings")
# Stored matches carry their payload's season id beside the payload, so that
# loads find a season's matches by column rather than by parsing JSON.
SEASON_COLUMN = "_season_id"
RUN_ID_PREFIX = "nightly-"
# Payloads pack so well that one file could hold a million; smaller files let more tasks parse them.
FILE_ROWS = 50_000


def with_season_column(matches: DataFrame) -> DataFrame:
    """Adds the payload's ``season.id`` as ``_season_id`` when it is missing."""
    if SEASON_COLUMN in matches.columns:
        return matches
    return matches.withColumn(SEASON_COLUMN, J.get(J.parse(F.col("payload")), "$.season.id", "bigint"))


@dataclass(frozen=True)
class State:
    """What the tables consist of: folders by partition, and the folders of each log."""

    applied: list[str] = field(default_factory=list)  # drop dates it holds
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    logs: dict[str, list[str]] = field(default_factory=dict)
    standings_at: int = 0  # how many change folders the league table reflects
    recorded: list[str] = field(default_factory=list)  # landed files that the tables reflect, for a streaming load


class RawStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs

    # -- states --------------------------------------------------------------
    def _path(self, path: str):
        p = self._hadoop.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def names(self, path: str) -> list[str]:
        """What a folder holds, in order; nothing if there is no such folder."""
        fs, p = self._path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def _states(self) -> list[str]:
        return [n for n in self.names(f"{self.root}/state") if n.endswith(".json")]

    def _read_state(self, name: str) -> State:
        fs, p = self._path(f"{self.root}/state/{name}")
        stream = fs.open(p)
        try:
            return State(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def exists(self) -> bool:
        return bool(self._states())

    def state(self) -> State:
        """The newest committed state."""
        names = self._states()
        return self._read_state(names[-1]) if names else State()

    def state_before(self, drop: str) -> State:
        """The newest committed state that holds no drop date from ``drop`` on."""
        for name in reversed(self._states()):
            state = self._read_state(name)
            if all(d < drop for d in state.applied):
                return state
        return State()

    def commit(self, state: State) -> State:
        """Makes ``state`` the current one; fails if another load has committed in the meantime."""
        names = self._states()
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        fs, temporary = self._path(f"{self.root}/state/{uuid.uuid4().hex}.tmp")
        stream = fs.create(temporary, False)
        stream.write(bytearray(json.dumps(asdict(state)).encode()))
        stream.close()
        final = self._hadoop.Path(f"{self.root}/state/{number:09d}.json")
        if fs.exists(final) or not fs.rename(temporary, final):
            raise RuntimeError(f"another load has committed state {number} of {self.root}")
        return state

    # -- tables --------------------------------------------------------------
    def _physical(self, name: str) -> StructType:
        struct = schemas.struct({**schemas.RAW_SCHEMAS, **schemas.MART_CONTRACTS}[name])
        return struct.add(SEASON_COLUMN, LongType()) if name == "raw_matches" else struct

    def table(self, name: str, physical: bool = False, state: State | None = None) -> DataFrame:
        """A stored table with its declared columns, in declared order.

        ``physical`` also returns the columns kept for the loader's use, and
        ``state`` reads another state than the newest one.
        """
        state = state or self.state()
        if name in schemas.LOGS or name in state.logs:
            return self.log(name, state.logs.get(name, []))
        struct = self._physical(name)
        paths = [f"{self.root}/{name}/version={v}/{folder}" for folder, v in sorted(state.tables.get(name, {}).items())]
        if paths:
            df = self.spark.read.schema(struct).option("basePath", f"{self.root}/{name}").parquet(*paths)
        else:
            df = self.spark.createDataFrame([], struct)
        return df.select(*[c for c in struct.fieldNames() if physical or c != SEASON_COLUMN])

    def log(self, name: str, versions: list[str]) -> DataFrame:
        """The rows of a log that the given folders hold."""
        struct = schemas.struct({**schemas.LOGS, **schemas.MART_CONTRACTS}[name])
        if not versions:
            return self.spark.createDataFrame([], struct)
        return self.spark.read.schema(struct).parquet(*[f"{self.root}/{name}/version={v}" for v in versions])

    def put(self, state: State, name: str, rows: DataFrame, touched: DataFrame | None = None) -> State:
        """``state`` with new contents for the competitions that ``touched`` lists, or for the whole table.

        ``rows`` holds all their rows; a competition without any disappears.
        """
        version, cols = uuid.uuid4().hex, self._physical(name).fieldNames()
        rows = with_season_column(rows) if name == "raw_matches" else rows
        path = f"{self.root}/{name}/version={version}"
        rows.select(*cols).hint("rebalance", PARTITION).write.option("maxRecordsPerFile", FILE_ROWS).partitionBy(PARTITION).parquet(path)
        kept = {}
        if touched is not None:
            gone = {partition_folder(self.spark, r[0]) for r in touched.select(PARTITION).distinct().collect()}
            kept = {f: v for f, v in state.tables.get(name, {}).items() if f not in gone}
        arrived = {f: version for f in self.names(path) if f.startswith(f"{PARTITION}=")}
        return replace(state, tables={**state.tables, name: {**kept, **arrived}})

    def append(self, state: State, name: str, rows: DataFrame) -> State:
        """``state`` with ``rows`` at the end of a log; what the log holds already is never rewritten."""
        version = uuid.uuid4().hex
        rows.select(*schemas.struct({**schemas.LOGS, **schemas.MART_CONTRACTS}[name]).fieldNames()).write.parquet(f"{self.root}/{name}/version={version}")
        return replace(state, logs={**state.logs, name: [*state.logs.get(name, []), version]})

    def seeded(self, tables: dict[str, DataFrame], load_runs: DataFrame | None = None) -> State:
        """A starting state: the given raw tables (missing ones are empty), their seasons and the run log."""
        written = session.at_once(*[partial(self.put, State(), name, df) for name, df in tables.items()])
        state = State(tables={name: s.tables[name] for name, s in zip(tables, written)})
        if "raw_matches" in tables:
            state = self.append(state, "seasons", history.first_seasons(self.table("raw_matches", physical=True, state=state)))
        if load_runs is not None:
            state = self.append(state, "load_runs", load_runs)
        return state

    def seed(self, tables: dict[str, DataFrame], load_runs: DataFrame | None = None) -> "RawStore":
        """Commits the starting state of the given tables."""
        self.commit(self.seeded(tables, load_runs))
        return self

    def loaded_drops(self) -> set[str]:
        """The drop dates that the current state has seen, accepted or not."""
        return set(self.state().applied)


def partition_folder(spark: SparkSession, value: str | None, column: str = PARTITION) -> str:
    """The folder in which Spark keeps a partition's rows."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


def swap_partitions(rows: DataFrame, touched: DataFrame, path: str, by: tuple[str, ...] = (PARTITION,), present: DataFrame | None = None) -> None:
    """Replace the partitions of a table that ``touched`` lists by ``rows``.

    Dynamic overwrite leaves a partition alone when no row falls into it, so
    those that lost all their rows are overwritten with an empty file.
    ``present`` lists the partitions of ``rows`` where that is cheaper to find.
    """
    spark = rows.sparkSession
    left = (rows if present is None else present).select(*[F.col(c).alias(f"_{c}") for c in by]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    emptied = touched.select(*by).distinct().join(left, same, "left_anti").collect()
    rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    nothing = spark.createDataFrame([], rows.schema).drop(*by)
    for values in emptied:
        folders = [partition_folder(spark, None if v is None else str(v), c) for c, v in zip(by, values)]
        nothing.write.mode("overwrite").parquet("/".join([path, *folders]))
