"""Working-folder cleanup and range-partition sizing."""

from __future__ import annotations

import os

from kennel.operators import keys as K
from kennel.session import scratch_scope, shared_dir, work_dir
from kennel.sources.tables import read_table


def test_scratch_scope_removes_only_its_own_folders(spark):
    kept = work_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with scratch_scope(spark) as created:
        inner = work_dir(spark, "inner")
        spark.range(3).write.parquet(inner)
    assert created == [inner]
    local = lambda p: p.replace("file:", "")
    assert not os.path.exists(local(inner))
    assert os.path.exists(local(kept))
    assert kept.startswith(shared_dir(spark))


def test_partition_count_follows_size_and_bounds(spark, sf001):
    wide = read_table(spark, sf001, "sale_records")
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert K.range_partitions(wide, None) == base
    assert K.range_partitions(wide, 3) == 3
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
        grown = K.range_partitions(wide, None)
        assert base < grown <= K.MAX_RANGE_PARTITIONS
        # A chain of self-joins has an estimate far above its inputs; the inputs bound it.
        chained = wide.alias("a").join(wide.alias("b"), "internal_id").join(wide.alias("c"), "internal_id")
        assert K.range_partitions(chained, None) <= 3 * grown + 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert K._bytes("64MB") == 64 << 20 and K._bytes("1g") == 1 << 30 and K._bytes("4096") == 4096


def test_scopes_of_other_threads_are_left_alone(spark):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(1) as pool, scratch_scope(spark) as created:
        other = pool.submit(work_dir, spark, "other").result()
        mine = work_dir(spark, "mine")
        assert created == [mine] and other != mine
