"""Spark session settings for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (reports bucket by UTC), AQE to
# coalesce small shuffles and split skewed join partitions at run time; JSON
# objects that repeat a field name keep its last value.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "ledgerflow", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Session with :data:`JOB_CONF` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage with ``DataFrame.checkpoint()``.

    Taken from ``spark.checkpoint.dir``. Where that is unset, a folder in the
    session's warehouse is used, which all executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder, for a result read by several
    branches of one plan.

    Spark cannot share a shuffle between branches whose columns were pruned
    differently, so without this each branch would parse the same messages
    again. The checkpoint is written once, cuts the lineage, and survives the
    loss of an executor. Shuffle files that it was made from are removed at once:
    jobs of many steps would otherwise fill the disk until the driver collects garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for DataFrames made under it
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
