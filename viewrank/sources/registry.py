"""Read-only access to the schema registry. The library never registers schemas."""

import json
import logging
import time
from collections.abc import Callable, Iterable
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewrank import schemas
from viewrank.functions.avro import frame_schema_id
from viewrank.sources.topics import read_topic

log = logging.getLogger(__name__)

REQUEST_TIMEOUT_SECONDS = 30
# Exponential backoff delays for retrying failed requests.
RETRY_SECONDS = (1, 2, 4, 8, 16, 32, 64)

FieldTypes = dict[str, str]


class Subject(NamedTuple):
    """A topic's registry subject name and the fields its schemas must include."""

    name: str
    record: StructType


VIEWS = Subject("pageviews-value", schemas.VIEW_RECORD)
USERS = Subject("users-value", schemas.USER_RECORD)
TOP_PAGES = Subject("toppages-value", schemas.TOP_PAGE_RECORD)
_SUBJECT_NAMES = [VIEWS.name, USERS.name, TOP_PAGES.name]


class RegisteredSchema(NamedTuple):
    schema_id: int
    subject: str
    schema_text: str


def is_url(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def _get_json(url: str) -> Any:
    with urlopen(url, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return json.load(response)


class RegistrySnapshot:
    """A point-in-time snapshot of a subset of the registered schemas."""

    def __init__(self, registered_schemas: Iterable[RegisteredSchema]) -> None:
        self._schemas = list(registered_schemas)

    def ids(self) -> list[int]:
        return [schema.schema_id for schema in self._schemas]

    def layouts(self, subject: Subject) -> dict[int, FieldTypes]:
        """Map the ID of each compatible schema in a subject to its field names and types, in wire order.

        A compatible schema is a record that has only long and string fields and includes all required fields.
        """
        required = {field.name: field.dataType.typeName() for field in subject.record}
        parsed = {
            s.schema_id: _parse_field_types(s.schema_text)
            for s in self._schemas
            if s.subject == subject.name
        }
        return {
            schema_id: layout
            for schema_id, layout in parsed.items()
            if required.items() <= layout.items()
        }

    def newest_id(self, subject: Subject) -> int | None:
        """Return the subject's latest schema ID, used in output frame headers, or None if it has no schema."""
        return max(
            (s.schema_id for s in self._schemas if s.subject == subject.name),
            default=None,
        )

    def newest_writable(self, subject: Subject) -> tuple[int, StructType] | None:
        """Return the ID and wire-order fields of the latest schema with exactly the required fields, or None."""
        matches = {
            key: layout
            for key, layout in self.layouts(subject).items()
            if len(layout) == len(subject.record)
        }
        if not matches:
            return None
        return max(matches), StructType(
            [subject.record[name] for name in matches[max(matches)]]
        )


class StoredRegistry:
    """A file-backed copy of the schema registry, reloaded on every lookup."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def for_frames(self, frames: DataFrame) -> RegistrySnapshot:
        """Return the schemas referenced by ``frames``, regardless of subject."""
        schema_ids = frames.select(
            frame_schema_id("payload").alias("schema_id")
        ).distinct()
        return self._collect(self._read().join(schema_ids, "schema_id", "left_semi"))

    def for_subject(self, subject: Subject) -> RegistrySnapshot:
        return self._collect(self._read().where(col("subject") == subject.name))

    def _read(self) -> DataFrame:
        return read_topic(self._spark, self._path, schemas.REGISTRY)

    def _collect(self, df: DataFrame) -> RegistrySnapshot:
        return RegistrySnapshot(
            RegisteredSchema(*row)
            for row in df.select(*RegisteredSchema._fields).collect()
        )


class RegistryClient:
    """Schema registry REST client. Each lookup refreshes the version list, and fetched schemas are cached."""

    def __init__(self, url: str, get_json: Callable[[str], Any] = _get_json) -> None:
        self._subjects = f"{url.rstrip('/')}/subjects"
        self._get_json = get_json
        self._fetched: dict[str, RegisteredSchema] = {}

    def for_frames(self, _frames: DataFrame) -> RegistrySnapshot:
        """Return all schemas for the three subjects. This avoids per-ID lookups, which corrupt frames would slow."""
        return self._refreshed(_SUBJECT_NAMES)

    def for_subject(self, subject: Subject) -> RegistrySnapshot:
        return self._refreshed([subject.name])

    def _refreshed(self, subject_names: Iterable[str]) -> RegistrySnapshot:
        for name in set(subject_names).intersection(self._get(self._subjects)):
            versions_url = f"{self._subjects}/{quote(name)}/versions"
            for url in {
                f"{versions_url}/{version}" for version in self._get(versions_url)
            } - self._fetched.keys():
                response = self._get(url)
                self._fetched[url] = RegisteredSchema(
                    response["id"], name, response["schema"]
                )
        return RegistrySnapshot(self._fetched.values())

    def _get(self, url: str) -> Any:
        for delay in RETRY_SECONDS:
            try:
                return self._get_json(url)
            except (OSError, HTTPException) as error:
                log.warning(
                    "the registry did not answer (%s); trying again in %d s",
                    error,
                    delay,
                )
                time.sleep(delay)
        return self._get_json(url)


def open_registry(
    spark: SparkSession, location: str
) -> StoredRegistry | RegistryClient:
    """Return a REST client if ``location`` is a URL, or a file-backed registry if it is a path.

    Look up schemas only after the frames have been received, since producers register a schema before using it.
    """
    return (
        RegistryClient(location)
        if is_url(location)
        else StoredRegistry(spark, location)
    )


def _parse_field_types(schema_text: str) -> FieldTypes:
    """Parse the field types of a flat Avro record of longs and strings. Return an empty dict for any other input."""
    try:
        schema = json.loads(schema_text)
        layout = {
            field["name"]: _type_name(field["type"]) for field in schema["fields"]
        }
        is_record = schema["type"] == "record" and len(layout) == len(schema["fields"])
    except (ValueError, KeyError, TypeError):
        return {}
    return (
        layout
        if is_record
        and all(field_type in ("long", "string") for field_type in layout.values())
        else {}
    )


def _type_name(avro_type: Any) -> Any:
    """Return the Avro type name. A primitive is written as ``"long"`` or, with properties, as ``{"type": "long"}``."""
    return avro_type["type"] if isinstance(avro_type, dict) else avro_type
