"""What the shared session helpers leave behind."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from ledgerflow.session import SHUFFLE_CLEANUP, checkpointed


def _shuffle_files(spark) -> set[str]:
    """Shuffle data in the folders where this session's tasks keep it."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {str(f) for folder in folders for f in Path(folder).rglob("shuffle_*.data")}


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    earlier = _shuffle_files(spark)
    kept = checkpointed(counts)
    deadline = time.monotonic() + 20
    while (left := _shuffle_files(spark) - earlier) and time.monotonic() < deadline:  # Spark removes them in the background
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    assert kept.count() == counts.count() == 10  # both can still be read
