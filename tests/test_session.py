from grantscope.session import (
    MAX_SHUFFLE_PARTITIONS,
    MIN_SHUFFLE_PARTITIONS,
    input_bytes,
    new_run_dir,
    shuffle_partitions_for,
    size_for_input,
)


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions_for(10 * 2**40) == 26215
    assert shuffle_partitions_for(100 * 2**40) == MAX_SHUFFLE_PARTITIONS


def test_size_for_input_measures_the_drop(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, sf001) > 0
        settings = size_for_input(spark, sf001)
        assert spark.conf.get("spark.sql.shuffle.partitions") == settings["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_run_dirs_are_fresh(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")
