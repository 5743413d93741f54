"""Reading the warehouse tables: one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturelake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table under ``root``; columns in declared order when known."""
    df = spark.read.parquet(table_path(root, name))
    declared = {**schemas.RAW_SCHEMAS, "load_runs": schemas.LOAD_RUNS, "competitions": schemas.COMPETITIONS,
                "responses": schemas.RESPONSES}.get(name)
    if declared is not None:
        declared = schemas.struct(declared)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return df
