"""Database- and catalog-backed stores, accessed through Spark connectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.functions.fields import object_id
from rollbook.operators.copies import with_duplicate_index
from rollbook.operators.versions import filter_newer_versions
from rollbook.schemas import (
    DOCUMENT_SCHEMA,
    DOCUMENT_COLUMNS,
    MESSAGE_KEY,
    PROFILE_SCHEMA,
    PROFILE_COLUMNS,
    VERSION_SCHEMA,
    VERSION_ORDER,
)
from rollbook.sources import files
from rollbook.sources.scratch import cached
from rollbook.sources.stores import to_export_lines

_CASSANDRA_CATALOG = "rollbook_cassandra"
_CASSANDRA_CATALOG_CLASS = "com.datastax.spark.connector.datasource.CassandraCatalog"
_CASSANDRA_HOSTS = "spark.cassandra.connection.host"
_CQL_TYPES = {"string": "text", "integer": "int", "long": "bigint"}

# Cassandra timestamps have only millisecond precision, so store the time as epoch microseconds.
_CASSANDRA_VERSION_SCHEMA = StructType(
    [StructField("msg_micros", LongType()), *VERSION_SCHEMA[1:]]
)

# Projects each MongoDB document into a single field, which the connector serializes as JSON.
_FULL_DOCUMENT_PIPELINE = '[{"$project": {"_id": 0, "document": "$$ROOT"}}]'


def ensure_namespace(
    spark: SparkSession,
    name_parts: Sequence[str],
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a namespace if it does not exist."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(*name_parts)}"
    if location:
        statement += f" LOCATION {_quote_literal(location)}"
    if properties:
        pairs = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        statement += f" WITH DBPROPERTIES ({', '.join(pairs)})"
    spark.sql(statement)


def ensure_table(
    spark: SparkSession,
    name_parts: Sequence[str],
    schema: StructType,
    provider: str = "parquet",
    partition_key: str | None = None,
    location: str | None = None,
    buckets: tuple[str, int] | None = None,
) -> None:
    """Create a table if it does not exist, preserving any existing data.

    Args:
        buckets: The column to bucket and sort by, and the number of buckets.
    """
    statement = f"CREATE TABLE IF NOT EXISTS {_quote_identifier(*name_parts)} ({schema.toDDL()})"
    statement += f" USING {provider}"
    if partition_key:
        statement += f" PARTITIONED BY ({_quote_identifier(partition_key)})"
    if buckets:
        bucket_col = _quote_identifier(buckets[0])
        statement += f" CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {buckets[1]} BUCKETS"
    if location:
        statement += f" LOCATION {_quote_literal(location)}"
    spark.sql(statement)


@dataclass(frozen=True)
class CatalogProfileStore:
    """Profile store backed by a Spark catalog and queryable with SQL.

    ``table`` is an 11-column view of the latest row per id. Batches are appended to the underlying
    versions table, so replaying a batch does not change the view.
    """

    namespace: Sequence[str]
    table: str
    location: str | None = None

    def create(self, spark: SparkSession) -> None:
        ensure_namespace(spark, self.namespace, self.location)
        view = _quote_identifier(*self.namespace, self.table)
        if (
            spark.catalog.tableExists(view)
            and spark.catalog.getTable(view).tableType != "VIEW"
        ):
            raise ValueError(f"{view} is a plain table, which cannot take upserts")
        # An explicit location lets a catalog without a metastore find data from earlier runs.
        namespace_uri = spark.catalog.getDatabase(
            _quote_identifier(*self.namespace)
        ).locationUri
        versions_dir = namespace_uri and files.child(namespace_uri, self._versions[-1])
        ensure_table(
            spark,
            self._versions,
            StructType([*PROFILE_SCHEMA, *VERSION_SCHEMA]),
            location=versions_dir,
        )
        value_cols = ", ".join(name for name in PROFILE_COLUMNS if name != "id")
        spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {view} AS
            SELECT id, newest.* FROM (
                SELECT id, max_by(struct({value_cols}), struct({", ".join(VERSION_ORDER)})) AS newest
                FROM {_quote_identifier(*self._versions)}
                GROUP BY id
            )
        """)
        # Creating the view caches the file listing, which would hide files a stream adds later.
        spark.catalog.refreshTable(_quote_identifier(*self._versions))

    def write(self, df: DataFrame, batch_name: str) -> None:
        df.select(*PROFILE_COLUMNS, *VERSION_ORDER).write.insertInto(
            _quote_identifier(*self._versions)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(_quote_identifier(*self._versions))
        return spark.table(_quote_identifier(*self.namespace, self.table))

    @property
    def _versions(self) -> tuple[str, ...]:
        return (*self.namespace, f"{self.table}_versions")


@dataclass(frozen=True)
class CassandraProfiles:
    """Profile store backed by Cassandra, with the id as primary key. Requires the connector.

    Cassandra uses last-write-wins, and its write timestamp is too small to encode a full version.
    Each id's version is therefore tracked in a second table, ``<table>_versions``, and a row is
    upserted only if it is not older than the stored version. Concurrent writers are not supported.

    Attributes:
        uuid_key: Create the tables with a ``uuid`` primary key. All ids must then be UUIDs.
    """

    hosts: str
    keyspace: str
    table: str
    replication: Mapping[str, str] = field(
        default_factory=lambda: {"class": "SimpleStrategy", "replication_factor": "1"}
    )
    uuid_key: bool = False

    def create(self, spark: SparkSession) -> None:
        self._register(spark)
        namespace = (_CASSANDRA_CATALOG, self.keyspace)
        ensure_namespace(spark, namespace, properties=self.replication)
        versions_schema = StructType([PROFILE_SCHEMA["id"], *_CASSANDRA_VERSION_SCHEMA])
        for table, schema in {
            self.table: PROFILE_SCHEMA,
            self._versions: versions_schema,
        }.items():
            if self.uuid_key:
                self._create_with_uuid_key(spark, table, schema)
            else:
                ensure_table(
                    spark, (*namespace, table), schema, "cassandra", partition_key="id"
                )

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Upsert a batch, versions first. A retry matches its own versions and rewrites the rows."""
        # With the connector's session extensions, this join reads only the batch's keys.
        direct_join_reader = df.sparkSession.read.option("directJoinSetting", "on")
        reader = self._address(direct_join_reader, self._versions)
        stored_versions_df = reader.load().withColumn(
            "msg_time", F.timestamp_micros("msg_micros")
        )
        with cached(
            filter_newer_versions(df, stored_versions_df, or_equal=True)
        ) as upserts_df:
            versions_df = upserts_df.withColumn("msg_micros", F.unix_micros("msg_time"))
            self._append(
                versions_df.select("id", *_CASSANDRA_VERSION_SCHEMA.names),
                self._versions,
            )
            self._append(upserts_df.select(*PROFILE_COLUMNS), self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._address(spark.read, self.table).load().select(*PROFILE_COLUMNS)

    @property
    def _versions(self) -> str:
        return f"{self.table}_versions"

    def _register(self, spark: SparkSession) -> None:
        catalog_conf_key = f"spark.sql.catalog.{_CASSANDRA_CATALOG}"
        spark.conf.set(catalog_conf_key, _CASSANDRA_CATALOG_CLASS)
        spark.conf.set(f"{catalog_conf_key}.{_CASSANDRA_HOSTS}", self.hosts)

    def _create_with_uuid_key(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        """Create a table via the connector's CQL session, as Spark DDL has no ``uuid`` type."""
        column_defs = ", ".join(
            f'"{f.name}" {_CQL_TYPES[f.dataType.typeName()]}' for f in schema[1:]
        )
        qualified_name = ".".join(
            '"' + part.replace('"', '""') + '"' for part in (self.keyspace, table)
        )
        conf = spark.sparkContext.getConf().set(_CASSANDRA_HOSTS, self.hosts)
        connector = spark._jvm.com.datastax.spark.connector.cql.CassandraConnector
        with closing(connector.apply(conf._jconf).openSession()) as session:
            session.execute(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} (id uuid PRIMARY KEY, {column_defs})"
            )

    def _append(self, df: DataFrame, table: str) -> None:
        self._address(df.write, table).mode("append").save()

    def _address(self, reader_or_writer, table: str):
        return (
            reader_or_writer.format("org.apache.spark.sql.cassandra")
            .option(_CASSANDRA_HOSTS, self.hosts)
            .options(keyspace=self.keyspace, table=table)
        )


@dataclass(frozen=True)
class MongoDocumentStore:
    """Analytics document store backed by MongoDB. Requires connector version 10 or later.

    A document's key combines the message timestamp with a hash of the batch name, the position in
    the topic and the duplicate index. Every row thus inserts a document, and retries are idempotent.
    """

    uri: str = field(repr=False)
    database: str
    collection: str

    def create(self, spark: SparkSession) -> None:
        """Do nothing; MongoDB creates the collection on first insert."""

    def write(self, df: DataFrame, batch_name: str) -> None:
        indexed_df = with_duplicate_index(
            df.select("topic", *VERSION_ORDER, *DOCUMENT_COLUMNS)
        )
        digest = F.xxhash64(
            F.lit(batch_name), "topic", *MESSAGE_KEY, "position", "copy"
        )
        documents_df = indexed_df.select(
            object_id("msg_time", digest).alias("_id"), *DOCUMENT_COLUMNS
        )
        self._address(documents_df.write).option("operationType", "replace").mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._address(spark.read).schema(DOCUMENT_SCHEMA).load()

    def export(self, spark: SparkSession) -> DataFrame:
        documents_df = (
            self._address(spark.read)
            .schema(f"_id STRING, {DOCUMENT_SCHEMA.toDDL()}")
            .load()
        )
        return documents_df.withColumnRenamed("_id", "object_id")

    def dump(self, spark: SparkSession) -> DataFrame:
        reader = self._address(spark.read).option(
            "aggregation.pipeline", _FULL_DOCUMENT_PIPELINE
        )
        return to_export_lines(reader.schema("document STRING").load())

    def _address(self, reader_or_writer):
        return (
            reader_or_writer.format("mongodb")
            .option("connection.uri", self.uri)
            .options(database=self.database, collection=self.collection)
        )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
