"""Encode and decode Avro records of ``long`` and ``string`` fields in the Schema Registry wire format.

A frame consists of the magic byte 0, a 4-byte big-endian schema id and the record's fields in order. A long
is a zigzag varint; a string is its byte length encoded as a long, followed by UTF-8 data.

``from_avro`` needs an extra package, takes one schema per call and accepts invalid UTF-8. Parsing the
bytes with SQL expressions is several times slower than vectorized decoding of an Arrow batch.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    octet_length,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StringType, StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
# A varint has at most ten bytes with seven data bits each, least significant group first.
VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)


def frame_schema_id(payload: str) -> Column:
    """Extract the unsigned schema id from a frame header, or null if the header is invalid."""
    has_header = (length(payload) >= HEADER_BYTES) & (
        substring(payload, 1, 1) == lit(b"\x00")
    )
    return when(has_header, conv(F.hex(substring(payload, 2, 4)), 16, 10).cast("long"))


def read_frame(
    payload: str,
    schema_id: str,
    writer_schemas: Mapping[int, Mapping[str, str]],
    schema: StructType,
) -> Column:
    """Decode a frame into ``schema``, matching fields by name. Return null if any part of the record is malformed.

    :param writer_schemas: maps each schema id to the writer's field names and Avro types in wire order.
    """
    names = schema.names
    record_type = to_arrow_type(schema)

    def read_frames(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        # Each row has an index into the decoded records, which defaults to the null record at index 0.
        records = [pa.nulls(1, record_type)]
        record_indices = np.zeros(len(payloads), np.int64)
        ids = schema_ids.fill_null(-1).to_numpy()
        for writer_schema_id in writer_schemas.keys() & set(
            schema_ids.unique().to_pylist()
        ):
            rows = np.flatnonzero(ids == writer_schema_id)
            reader = _VectorizedFrameReader(payloads.take(rows))
            fields = {
                name: reader.read(avro_type)
                for name, avro_type in writer_schemas[writer_schema_id].items()
            }
            record_indices[rows[reader.readable]] = sum(
                map(len, records)
            ) + np.flatnonzero(reader.readable)
            records.append(
                pa.StructArray.from_arrays(
                    [fields[name] for name in names], fields=list(record_type)
                )
            )
        return pa.concat_arrays(records).take(record_indices)

    return arrow_udf(read_frames, schema)(payload, schema_id)


def write_frame(schema: StructType, schema_id: int | None) -> Column:
    """Encode the ``schema`` columns, which must be non-null, as a frame in field order; null without a schema id."""
    if schema_id is None:
        return lit(None).cast("binary")
    varint_udf = arrow_udf(_encode_varints, BinaryType())
    parts = [lit(b"\x00" + schema_id.to_bytes(4, "big"))]
    for field in schema:
        if isinstance(field.dataType, StringType):
            parts += [
                varint_udf(octet_length(field.name)),
                col(field.name).cast("binary"),
            ]
        else:
            parts.append(varint_udf(field.name))
    return concat(*parts)


class _VectorizedFrameReader:
    """Decodes one field at a time across a batch of frames. ``readable`` is set to False for malformed frames."""

    def __init__(self, frames: pa.Array) -> None:
        _, offsets, self._data = frames.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(frames) + 1)
        self._at = bounds[:-1] + HEADER_BYTES
        self._end = bounds[1:]
        self.readable = np.ones(len(frames), bool)

    def read(self, avro_type: str) -> pa.Array:
        return self._strings() if avro_type == "string" else pa.array(self._longs())

    def _longs(self) -> np.ndarray:
        data = np.frombuffer(self._data, np.uint8)
        zigzag = np.zeros(len(self._at), np.uint64)
        pending_rows = np.flatnonzero(self.readable)
        self.readable[:] = False
        for shift in VARINT_SHIFTS:
            rows = pending_rows[self._at[pending_rows] < self._end[pending_rows]]
            byte = data[self._at[rows]]
            self._at[rows] += 1
            zigzag[rows] |= (byte & 127).astype(np.uint64) << shift
            self.readable[rows[byte < 128]] = True
            pending_rows = rows[byte >= 128]
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _strings(self) -> pa.Array:
        lengths = self._longs()
        self.readable &= (lengths >= 0) & (lengths <= self._end - self._at)
        starts, self._at = self._at, self._at + np.where(self.readable, lengths, 0)

        # Split the buffer at each string's start and end; the even-indexed segments are the strings.
        offsets = np.column_stack([starts, self._at]).ravel()
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self._data],
        )
        strings = segments.take(np.arange(0, len(offsets), 2))

        self.readable[_find_invalid_utf8(strings)] = False
        return strings.take(
            pa.array(np.arange(len(strings)), mask=~self.readable)
        ).cast(pa.string())


def _find_invalid_utf8(strings: pa.Array, offset: int = 0) -> list[int]:
    """Return the indices of invalid UTF-8 values. Validates in bulk with Arrow and bisects only slices that fail."""
    try:
        strings.cast(pa.large_string())
    except pa.ArrowInvalid:
        mid = len(strings) // 2
        return (
            _find_invalid_utf8(strings[:mid], offset)
            + _find_invalid_utf8(strings[mid:], offset + mid)
            if mid
            else [offset]
        )
    return []


def _encode_varints(numbers: pa.Array) -> pa.Array:
    values = numbers.to_numpy().astype(np.int64)
    shifted = ((values << 1) ^ (values >> 63)).view(np.uint64)[:, None] >> VARINT_SHIFTS
    byte_mask = (shifted > 0) | (VARINT_SHIFTS == 0)
    data = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[byte_mask]
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
