"""Topic tables: landed broker messages with a declared envelope.

Each topic is stored as Parquet with the envelope below (the column names of
Spark's Kafka source plus a message id). The same table is read in batch for
replays and reports, or as a stream by the standalone jobs. Progress of a
stream is kept in its checkpoint, one per consumer group.

A message can land twice (redelivery); such rows share ``msg_id`` and are equal
in every column, and every job counts them once.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

ENVELOPE = StructType(
    [
        StructField("msg_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
POSITION = ["timestamp", "partition", "offset"]

# Landed table of each input topic.
PROFIT = "profit_msgs"
CHAIN_LOG = "chain_log_msgs"
GRID = "grid_msgs"
HOARDING = "hoarding_msgs"
RECHARGE = "recharge_msgs"
WITHDRAW = "withdraw_msgs"
TRANSFER = "transfer_msgs"

# Topic name carried by each table.
TOPIC_OF_TABLE = {
    PROFIT: "BI_PROFIT",
    CHAIN_LOG: "BI_CHAIN_LOG",
    GRID: "BI_GRID",
    HOARDING: "BI-HOARDING",
    RECHARGE: "BI-RECHARGE",
    WITHDRAW: "BI-WITHDRAW",
    TRANSFER: "BI-TRANSFER",
}
ALL_TABLES = list(TOPIC_OF_TABLE)
WALLET_TABLES = [RECHARGE, WITHDRAW, TRANSFER]
ARCHIVE_TABLES = [RECHARGE, WITHDRAW, TRANSFER, CHAIN_LOG]

# Output topics.
PROFIT_ALERT_TOPIC = "SYSTEM_PROFIT_SLID"
PROFIT_ALARM_TOPIC = "SYSTEM_PROFIT_ALARM"
GAS_ALERT_TOPIC = "SYSTEM_CHAIN_GAS"


@dataclass(frozen=True)
class Storage:
    """Format and options by which Spark reads or writes a topic or table.

    Files need a path. A source without one, such as a broker, brings its own schema:
    ``columns`` then gives the SQL for each envelope column over the source's own
    columns (``{"value": "CAST(value AS STRING)", "timestamp": "timestamp", ...}``).
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def configure(self, reader_or_writer):
        """Sets format and options. Text formats would otherwise cut timestamps to milliseconds."""
        exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        return reader_or_writer.format(self.format).options(**{**exact, **self.options})

    def read(self, spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
        return self.configure(spark.read).schema(schema).load(path)

    def messages(self, reader, path: str | None = None) -> DataFrame:
        """Messages with their envelope from a reader of a batch or of a stream."""
        reader = self.configure(reader)
        if not self.columns:
            return reader.schema(ENVELOPE).load(path)
        loaded = reader.load(path) if path else reader.load()
        return loaded.selectExpr(*[f"CAST({self.columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in ENVELOPE.fields])


PARQUET = Storage()


def table_path(tables_dir: str, table: str) -> str:
    """Location of a landed topic table under ``tables_dir``."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Batch read of one topic table with the declared envelope schema."""
    _allow_repeated_fields(spark)
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, table))


def _allow_repeated_fields(spark: SparkSession) -> None:
    """Bodies that repeat a field name are objects too, in sessions built elsewhere as well."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def stream_topic(spark: SparkSession, path: str | None, max_files_per_trigger: int | None = None, storage: Storage = PARQUET) -> DataFrame:
    """Streaming read of a topic: a folder or glob of files, or a source without a path."""
    _allow_repeated_fields(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return storage.messages(reader, path)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    Copies of a message are equal in every column, so dropping repeated rows of any
    projection that holds ``msg_id`` removes exactly the copies. Callers project to
    the columns they need first, so only narrow rows cross the shuffle; the shuffle
    hashes whole rows led by the uniformly spread ``msg_id``, so hot addresses or
    strategies do not skew it.
    """
    return df.distinct()
