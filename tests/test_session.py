"""Session helpers."""

import time

from pyspark.sql import functions as F

from sluice.session import checkpointed


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_checkpoint_frees_its_shuffle_files(spark):
    before = _shuffle_files(spark)
    df = spark.range(1_000).repartition(4, "id").groupBy((F.col("id") % 10).alias("k")).count()
    kept = checkpointed(df)
    for _ in range(50):  # Spark removes them in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert sorted(tuple(r) for r in kept.collect()) == [(k, 100) for k in range(10)]
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
