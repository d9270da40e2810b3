"""What the JSON payloads of events hold.

Payloads are read by the standard library's parser, held to RFC 8259: no NaN or infinity, no raw line
break in a string, no text behind the object. Each task adds up its own rows, so only one row per
event type, field and kind leaves it.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS_TYPE = "event_type STRING, field STRING, kind STRING, n BIGINT"


class Members(list):
    """The members of a JSON object, with repeated names."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Numbers are not converted: their kind is all that counts, and they may be of any length.
PARSER = {"object_pairs_hook": Members, "parse_constant": _refuse, "parse_int": lambda _: 0, "parse_float": lambda _: 0}


def kind_of(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, Members):
        return "object"
    return "array" if isinstance(value, list) else "string" if isinstance(value, str) else "number"


def top_fields(payload: str | None) -> set[tuple[str, str]] | None:
    """(name, kind) of the top-level members, or None when the text is no JSON object.

    Half of a surrogate pair, which no UTF-8 text can hold, becomes '?'. An object that is nested
    deeper than the parser follows counts as none.
    """
    if not payload or "{" not in payload:
        return None
    try:
        found = json.loads(payload, **PARSER)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, Members):
        return None
    return {(name.encode("utf-8", "replace").decode("utf-8"), kind_of(value)) for name, value in found}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for event_type, payload in zip(batch.column("event_type").to_pylist(), batch.column("payload").to_pylist()):
            fields = top_fields(payload)
            counts.update([(event_type, None, None)] if fields is None else [(event_type, *f) for f in fields])
        columns = list(zip(*[(*key, n) for key, n in counts.items()])) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["event_type", "field", "kind", "n"])


def fields_by_type(silver: DataFrame) -> DataFrame:
    """Per event type, field and kind: how many events have a payload with such a top-level member.

    Events whose payload is null or no JSON object count with a null field and kind; an empty
    object counts nowhere. A name repeated in one payload counts once per kind.
    """
    counts = silver.select("event_type", "payload").mapInArrow(_count, FIELDS_TYPE)
    return counts.groupBy("event_type", "field", "kind").agg(F.sum("n").alias("n_events"))


# Executors run this module's functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
