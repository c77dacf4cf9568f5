"""Open topics and stores from location URIs, as passed on the command line.

A location without one of the schemes below is a directory on a file system accessible to Spark.
"""

from __future__ import annotations

from urllib.parse import SplitResult, parse_qsl, urlsplit

from rollbook.sources.databases import (
    CassandraProfiles,
    CatalogProfileStore,
    MongoDocumentStore,
)
from rollbook.sources.stores import (
    DocumentStore,
    Store,
    open_document_file_store,
    open_profile_file_store,
)
from rollbook.sources.topics import FolderTopic, KafkaTopic, Topic


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port,.../topic`` or a directory; ``?name=value`` adds a source option."""
    url = urlsplit(location)
    options = dict(parse_qsl(url.query))
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, *_names(url, "topic"), options)
    return FolderTopic(_strip_query_string(location), options)


def open_profiles(location: str) -> Store:
    """Open a profile store.

    Accepts ``cassandra://host:port,.../keyspace/table``, ``catalog://namespace/table`` or a
    directory. For Cassandra, ``?class=...&replication_factor=...`` configures the replication of
    a new keyspace.
    """
    url = urlsplit(location)
    if url.scheme == "cassandra":
        replication_kwargs = (
            {"replication": dict(parse_qsl(url.query))} if url.query else {}
        )
        return CassandraProfiles(
            url.netloc, *_names(url, "keyspace", "table"), **replication_kwargs
        )
    if url.scheme == "catalog":
        return CatalogProfileStore(tuple(url.netloc.split(".")), *_names(url, "table"))
    return open_profile_file_store(location)


def open_documents(location: str) -> DocumentStore:
    """``mongodb://host:port/database/collection``, or a folder, with ``?format=json`` for JSON."""
    url = urlsplit(location)
    if url.scheme in ("mongodb", "mongodb+srv"):
        connection_uri = url._replace(path="/").geturl()
        return MongoDocumentStore(
            connection_uri, *_names(url, "database", "collection")
        )
    return open_document_file_store(
        _strip_query_string(location),
        dict(parse_qsl(url.query)).get("format", "parquet"),
    )


def _strip_query_string(location: str) -> str:
    return location.partition("?")[0]


def _names(url: SplitResult, *expected_segments: str) -> list[str]:
    segments = url.path.strip("/").split("/")
    if len(segments) != len(expected_segments) or not all(segments):
        raise ValueError(
            f"a {url.scheme} location must end in /{'/'.join(expected_segments)}"
        )
    return segments
