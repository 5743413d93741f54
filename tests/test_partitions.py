"""Partition-wise writes leave no row behind."""

from fixturelake.plans.store import swap_partitions


def test_partition_that_lost_its_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, competition_code string")
    rows.write.partitionBy("competition_code").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    # the row of B moves to A; C is not touched
    moved = stored.where("competition_code = 'A'").union(spark.createDataFrame([(2, "A")], rows.schema))
    swap_partitions(moved, spark.createDataFrame([("A",), ("B",)], "competition_code string"), path)
    assert {tuple(r) for r in spark.read.schema(rows.schema).parquet(path).collect()} == {(1, "A"), (2, "A"), (3, "C")}
