"""Tests for calls to the Kafka, Cassandra and MongoDB connectors. No server is required."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from rollbook.operators.partitions import target_parallelism
from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import DOCUMENT_COLUMNS, MESSAGE_SCHEMA, PROFILE_COLUMNS
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.locations import open_documents, open_profiles, open_topic
from rollbook.streaming.ingest import create_document_sink
from tests.support.results import collect_tuples
from tests.support.rows import BASE_TIME, envelope, profile, create_messages_df, uuid

KAFKA_RECORD = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp,"
    " timestampType int"
)


class RecordingStub:
    """Stub for a Spark reader or writer that records the options it receives."""

    def __init__(self, rows):
        self.rows, self.told = rows, {}

    def options(self, **options):
        self.told |= options
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def format(self, name):
        return self.options(format=name)

    def mode(self, name):
        return self.options(mode=name)

    def schema(self, schema):
        return self.options(schema=schema)

    def load(self):
        return self.rows

    def save(self):
        self.options(saved=True)


@pytest.fixture
def writes(spark, monkeypatch):
    writers = []

    def record_write(rows):
        writers.append(RecordingStub(rows))
        return writers[-1]

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_write))
    return writers


@pytest.fixture
def accepted(spark):
    return accepted_profiles(
        create_messages_df(spark, *[envelope(profile())] * 2), SAMPLE_SETTINGS
    )


def test_kafka_stream_uses_message_schema_and_target_parallelism(spark, monkeypatch):
    reader = RecordingStub(spark.createDataFrame([], KAFKA_RECORD))
    monkeypatch.setattr(type(spark), "readStream", reader)
    topic = open_topic("kafka://one:9092,two:9092/users?maxOffsetsPerTrigger=5")
    assert topic.stream(spark).schema == MESSAGE_SCHEMA
    assert reader.told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "users",
        "startingOffsets": "earliest",
        "minPartitions": str(target_parallelism(spark)),
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_publishes_values_with_null_keys(spark, writes):
    open_topic("kafka://one:9092/users").publish(create_messages_df(spark, b"{}"))
    (write,) = writes
    assert collect_tuples(write.rows, "key", "value") == [(None, b"{}")]
    assert (
        write.told.items()
        >= {"format": "kafka", "topic": "users", "saved": True}.items()
    )


def test_cassandra_keyspace_and_table_are_created_only_if_missing(spark):
    session = Mock()
    store = open_profiles(
        "cassandra://node/shop/users?class=NetworkTopologyStrategy&east=3"
    )
    store.create(session)
    keyspace_ddl, table_ddl, _ = (call.args[0] for call in session.sql.call_args_list)
    assert keyspace_ddl.startswith(
        "CREATE NAMESPACE IF NOT EXISTS `rollbook_cassandra`.`shop`"
    )
    assert "'class' = 'NetworkTopologyStrategy', 'east' = '3'" in keyspace_ddl
    assert table_ddl.startswith(
        "CREATE TABLE IF NOT EXISTS `rollbook_cassandra`.`shop`.`users` (id "
    )
    assert table_ddl.endswith("USING cassandra PARTITIONED BY (`id`)")


def test_cassandra_supports_uuid_primary_key(spark):
    session = Mock()
    replace(open_profiles("cassandra://node/shop/users"), uuid_key=True).create(session)
    connector = session._jvm.com.datastax.spark.connector.cql.CassandraConnector
    table_ddl, versions_ddl = (
        call.args[0] for call in connector.apply().openSession().execute.call_args_list
    )
    assert table_ddl.startswith(
        'CREATE TABLE IF NOT EXISTS "shop"."users" (id uuid PRIMARY KEY, "gender" text'
    )
    assert '"users_versions" (id uuid PRIMARY KEY, "msg_micros" bigint' in versions_ddl


def test_cassandra_upsert_skips_rows_older_by_one_offset_or_microsecond(
    spark, writes, monkeypatch
):
    base_micros = int(BASE_TIME.timestamp()) * 10**6
    stored_versions = [
        (uuid(0), base_micros, 0, 1, 0),
        (uuid(1), base_micros + 1, 0, 0, 0),
        (uuid(2), base_micros, 0, 2, 0),
        (uuid(3), base_micros - 1, 2000, 9, 0),
    ]
    schema = (
        "id string, msg_micros long, msg_partition int, msg_offset long, position int"
    )
    monkeypatch.setattr(
        type(spark),
        "read",
        RecordingStub(spark.createDataFrame(stored_versions, schema)),
    )
    batch_df = accepted_profiles(
        create_messages_df(spark, *(envelope(profile(n)) for n in range(5))),
        SAMPLE_SETTINGS,
    )
    open_profiles("cassandra://node/shop/users").write(batch_df, "0")
    assert [write.told["table"] for write in writes] == ["users_versions", "users"]
    assert collect_tuples(writes[0].rows) == [
        (uuid(n), base_micros, 0, n, 0) for n in (2, 3, 4)
    ]
    assert (
        tuple(writes[1].rows.columns) == PROFILE_COLUMNS and writes[1].rows.count() == 3
    )


def test_mongo_ids_are_unique_for_duplicate_rows_and_stable_across_retries(
    accepted, writes
):
    sink = create_document_sink(
        open_documents("mongodb://node:27017/shop/visits?tls=true")
    )
    for batch_id in ("0", "0", "1"):
        sink.store.write(sink.prepare(accepted.union(accepted)), batch_id)
    first_ids, retry_ids, next_ids = (
        set(collect_tuples(write.rows, "_id")) for write in writes
    )
    assert first_ids == retry_ids and len(first_ids) == 4 and not first_ids & next_ids
    assert writes[0].rows.columns == ["_id", *DOCUMENT_COLUMNS]
    assert writes[0].told["connection.uri"] == "mongodb://node:27017/?tls=true"


def test_incomplete_uri_raises_descriptive_error():
    with pytest.raises(ValueError, match="must end in /keyspace/table"):
        open_profiles("cassandra://node/shop")


def test_kafka_batches_are_bounded_by_default(spark, monkeypatch):
    reader = RecordingStub(spark.createDataFrame([], KAFKA_RECORD))
    monkeypatch.setattr(type(spark), "readStream", reader)
    open_topic("kafka://one:9092/users").stream(spark)
    assert int(reader.told["maxOffsetsPerTrigger"]) == 100_000 * target_parallelism(
        spark
    )


def test_mongo_dump_returns_full_documents_for_schema_inference(spark, monkeypatch):
    reader = RecordingStub(spark.sql("SELECT '{}' AS document"))
    monkeypatch.setattr(type(spark), "read", reader)
    dump_df = open_documents("mongodb://node/shop/visits").dump(spark)
    assert collect_tuples(dump_df, "line_id", "doc_json") == [(0, "{}")]
    assert "$$ROOT" in reader.told["aggregation.pipeline"]
