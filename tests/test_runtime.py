"""Size guards: broadcasts need a proven bound, small-input spreading is a no-op at scale."""

import pytest
from pyspark.sql import functions as F

from stationlab.runtime import bounded_broadcast, collect_bounded, spread, stored_in_parts


def _is_broadcast_hint(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert _is_broadcast_hint(bounded_broadcast(small, max_rows=10))
    assert not _is_broadcast_hint(bounded_broadcast(small, max_rows=9))
    # A table known to bound the side's size can be counted instead.
    assert not _is_broadcast_hint(bounded_broadcast(small, max_rows=5, bound_by=spark.range(6)))
    assert _is_broadcast_hint(bounded_broadcast(small.where("id > 5"), max_rows=5, bound_by=spark.range(5)))


def test_collect_refuses_large_results(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError):
        collect_bounded(spark.range(4), 3, "ids")


def test_spread_leaves_partitioned_inputs_alone(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=parallelism * 2)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == parallelism


def test_spread_does_not_move_rows_for_a_few_more_parts(spark):
    parallelism = spark.sparkContext.defaultParallelism
    nearly = spark.range(0, 1000, numPartitions=parallelism - 1)
    assert spread(nearly) is nearly


def test_parts_of_a_stored_table_do_not_grow_with_it(spark):
    def largest_part(rows):
        table = spark.range(0, rows, numPartitions=2).selectExpr("id", "rand(1) as x")
        whole, in_parts = stored_in_parts(table, "parts", part_bytes=100_000)
        assert whole.count() == in_parts.count() == rows
        return max(r["count"] for r in in_parts.groupBy(F.spark_partition_id()).count().collect())

    assert largest_part(400_000) <= 1.5 * largest_part(100_000) < 50_000
