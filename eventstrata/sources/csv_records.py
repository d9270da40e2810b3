"""Scan delivered CSV bodies into records bound by header name.

The dialect is the one the ingest task reads, which is that of Python's ``csv`` module with
its default settings: comma separator, double-quote quoting with doubled quotes inside, no
escape character (backslashes are ordinary), quoted fields that may hold commas and line
breaks (kept byte for byte), spaces kept, records ending at LF, CRLF or a lone CR, empty lines skipped.
A quote opens a quoted field only at the start of a field, and text after a closing quote is
appended to the field.

Each body is one row, so a file is scanned by one task without any shuffle. Bodies reach
Python in Arrow batches (``mapInArrow``) and are split by the standard library's C tokenizer,
which is several times faster per core than splitting with regular expressions on the JVM.
The records of a file come back as one array column, built column by column in Arrow;
exploding it gives one row per record, and counting over it (validation) stays inside the
task.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstrata.schemas import EXTRA_FIELDS, REQUIRED_FIELDS

RECORD_TYPE = T.StructType(
    [T.StructField("record_no", T.LongType())] + [T.StructField(n, T.StringType()) for n in REQUIRED_FIELDS]
)

_ARROW_RECORD = pa.struct([pa.field("record_no", pa.int64())] + [pa.field(n, pa.string()) for n in REQUIRED_FIELDS])

_ARROW_EXTRA = pa.field(EXTRA_FIELDS.name, pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))

# Input bytes after which a batch's output is cut. Fields take several times their bytes while they are
# Python objects, so this and the largest file bound a task's memory, however many files it reads.
_SLICE_BYTES = 1 << 20


def _positions(header: list[str]) -> list[int]:
    """0-based position of the last header field named like each required field; -1 if absent."""
    last = {name: i for i, name in enumerate(header)}
    return [last.get(name, -1) for name in REQUIRED_FIELDS]


def _extra_positions(header: list[str]) -> list[tuple[str, int]]:
    """Each other header name, in code point order, with its last position."""
    return sorted((name, i) for name, i in {n: i for i, n in enumerate(header)}.items() if name not in REQUIRED_FIELDS)


def _scan_body(body: bytes | None, columns: list[list], extras: list | None = None) -> bool:
    """Append the records of one body to ``columns``; False when it is not valid UTF-8.

    The values of other columns are appended to ``extras`` where it is given.
    """
    if body is None:
        return False
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return False
    record_nos, fields = columns[0], columns[1:]
    positions = None
    number = 0
    for row in csv.reader(io.StringIO(text, newline="")):
        if not row:
            continue
        if positions is None:
            positions, others = _positions(row), _extra_positions(row)
            continue
        number += 1
        record_nos.append(number)
        width = len(row)
        for values, position in zip(fields, positions):
            values.append(row[position] if 0 <= position < width else None)
        if extras is not None:
            extras.append([(name, row[i] if i < width else None) for name, i in others])
    return True


def _records_batch(bodies: pa.Array, extra: bool):
    """(utf8_ok, records) Arrow arrays for some bodies, of which one at a time is copied."""
    columns: list[list] = [[] for _ in range(len(REQUIRED_FIELDS) + 1)]
    extras = [] if extra else None
    offsets = [0]
    valid = []
    for body in bodies:
        valid.append(_scan_body(body.as_py(), columns, extras))
        offsets.append(len(columns[0]))
    arrays = [pa.array(columns[0], pa.int64())] + [pa.array(v, pa.string()) for v in columns[1:]]
    fields = list(_ARROW_RECORD)
    if extra:
        arrays.append(pa.array(extras, _ARROW_EXTRA.type))
        fields.append(_ARROW_EXTRA)
    records = pa.StructArray.from_arrays(arrays, fields=fields)
    return pa.array(valid, pa.bool_()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), records)


def _scanner(body_col: str, names: list[str], extra: bool):
    def scan(batches):
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            sizes = pc.binary_length(batch.column(body_col)).to_pylist()
            start = 0
            while start < len(sizes):
                stop, size = start, 0
                while stop < len(sizes) and (stop == start or size < _SLICE_BYTES):
                    size += sizes[stop] or 0
                    stop += 1
                part = batch.slice(start, stop - start)
                valid, records = _records_batch(part.column(body_col), extra)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + [valid, records], names=names + ["utf8_ok", "records"]
                )
                start = stop

    return scan


def with_records(files: DataFrame, body_col: str = "body", extra: bool = False) -> DataFrame:
    """Replace the bodies by ``utf8_ok`` and ``records``, keeping the other columns.

    ``records`` is ARRAY<STRUCT<record_no, event_id, event_type, event_ts, payload>>: one
    element per data record, numbered from 1 in file order. A field present but empty is '';
    a field past the end of its record, or a column missing from the header, is null; surplus
    fields are ignored; when a header name repeats, its last position wins. A byte-order mark
    stays part of the first header name. A body that is not valid UTF-8 has no records and
    ``utf8_ok`` false.

    With ``extra``, each record also has ``extra_fields``: the values of all other header names,
    read by the same rules, in code point order of the names.
    """
    record = T.StructType([*RECORD_TYPE.fields, *([EXTRA_FIELDS] if extra else [])])
    names = [c for c in files.columns if c != body_col]
    schema = T.StructType(
        [files.schema[n] for n in names]
        + [T.StructField("utf8_ok", T.BooleanType()), T.StructField("records", T.ArrayType(record))]
    )
    return files.mapInArrow(_scanner(body_col, names, extra), schema)


def explode_records(files_with_records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data record: the ``keep`` columns followed by the record's fields."""
    return files_with_records.select(*keep, F.inline("records"))


def scan_csv(files: DataFrame) -> DataFrame:
    """Records of every delivered file: file_id, record_no and the four text fields."""
    return explode_records(with_records(files.select("file_id", "body")), ["file_id"])


# Executors run this module's functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
