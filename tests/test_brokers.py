"""Jobs that read from sources and send to targets that are no folders.

The broker is made up for the tests: a data source without a path that notes each
message sent to it in a journal.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ledgerflow.plans import chain_log
from ledgerflow.sources.topics import CHAIN_LOG, ENVELOPE, Storage, table_path
from ledgerflow.streaming import jobs, sinks
from ledgerflow.streaming.sinks import read_table


@dataclass
class Sent(WriterCommitMessage):
    rows: int


class JournalWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows):
        messages = [row.asDict() for row in rows]
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as file:
            file.writelines(json.dumps(m) + "\n" for m in messages)
        return Sent(len(messages))


class Journal(DataSource):
    @classmethod
    def name(cls):
        return "journal"

    def writer(self, schema, overwrite):
        return JournalWriter(self.options["journal"])


@pytest.fixture()
def broker(spark, scratch):
    spark.dataSource.register(Journal)
    folder = os.path.join(scratch, "journal")
    os.makedirs(folder)
    return Storage("journal", {"journal": folder})


def _received(broker: Storage) -> list[str]:
    folder = broker.options["journal"]
    return sorted(json.loads(line)["value"] for name in os.listdir(folder) for line in open(os.path.join(folder, name)))


def test_a_recorded_batch_is_not_sent_again(spark, odd_dir, scratch, broker, monkeypatch):
    source, paths = os.path.join(scratch, "topic"), [os.path.join(scratch, n) for n in ("archive", "rejects", "sent", "checkpoint")]
    spark.read.schema(ENVELOPE).parquet(table_path(odd_dir, CHAIN_LOG)).coalesce(1).write.parquet(source)

    def fail(*args):
        raise RuntimeError("stopped after sending")

    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped after sending"):
        broken.setattr(jobs, "record_messages", fail)
        jobs.chain_log_job(spark, source, *paths, broker=broker).awaitTermination()
    for _ in range(2):
        jobs.chain_log_job(spark, source, *paths, broker=broker).awaitTermination()
    want = sorted(r.value for r in chain_log.publish_raw(spark, odd_dir).collect())
    assert _received(broker) == want
    assert sorted(r.value for r in read_table(spark, paths[2]).collect()) == want


def test_a_source_without_a_path_or_schema(spark, scratch):
    # Spark's rate source makes up a rising number for each row.
    numbers = Storage("rate-micro-batch", {"rowsPerBatch": "20", "numPartitions": "2"}, {
        "msg_id": "CAST(value AS STRING)", "topic": "'BI-RECHARGE'", "offset": "value", "timestamp": "timestamp",
        "value": "concat('{\"orderNo\":\"', value, '\"}')",
    })
    paths = [os.path.join(scratch, n) for n in ("archive", "rejects", "checkpoint")]
    query = jobs.archive_job(spark, None, *paths, stored=numbers, trigger=jobs.Trigger(available_now=False, interval="1 second"))
    try:
        while (query.lastProgress or {"batchId": 0})["batchId"] < 2:
            assert query.exception() is None
            query.awaitTermination(1)
    finally:
        query.stop()
    rows = read_table(spark, paths[0]).orderBy("offset").collect()
    assert len(rows) >= 40 and [r.offset for r in rows] == list(range(len(rows)))
    assert rows[7].value == '{"orderNo":"7"}'


def test_a_batch_opens_only_its_own_days(spark, scratch):
    index = os.path.join(scratch, "ids")
    first = spark.sql("SELECT 'a' AS msg_id, timestamp'2026-03-02 23:59:59Z' AS timestamp UNION ALL SELECT 'b', timestamp'2026-03-04 00:00:00Z'")
    sinks.record_messages(first, 0, index)
    sinks.record_messages(first, 0, index)  # a retry
    # Another day's folder that cannot be read shows that it is not opened.
    os.makedirs(os.path.join(index, "day=2026-03-03"))
    with open(os.path.join(index, "day=2026-03-03", "part-0.parquet"), "w") as broken:
        broken.write("no parquet")
    again = first.unionByName(spark.sql("SELECT 'c' AS msg_id, timestamp'2026-03-02 00:00:00Z' AS timestamp"))
    assert [r.msg_id for r in sinks.unseen_messages(again, 1, index).collect()] == ["c"]
    assert sorted(r.msg_id for r in sinks.unseen_messages(again, 0, index).collect()) == ["a", "b", "c"]
