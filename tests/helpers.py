"""Shared test helpers: reference CSV reading and DataFrame comparison."""

import csv
import datetime
import decimal
import io

REQUIRED = ["event_id", "event_type", "event_ts", "payload"]


def reference_records(file_id, body: bytes):
    """Records of one body read with Python's csv module, bound to header names."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return []
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not rows:
        return []
    header = rows[0]
    pos = {n: max(i for i, h in enumerate(header) if h == n) for n in REQUIRED if n in header}
    out = []
    for k, r in enumerate(rows[1:], 1):
        out.append(
            (file_id, k) + tuple((r[pos[n]] if pos[n] < len(r) else None) if n in pos else None for n in REQUIRED)
        )
    return out


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def bronze_row(event_id, event_type, event_ts, payload, key, ingested_at, run="r1"):
    """A bronze row; timestamps are 'YYYY-MM-DD HH:MM:SS' texts or None."""

    def ts(t):
        return None if t is None else datetime.datetime.fromisoformat(t)

    return (event_id, event_type, ts(event_ts), payload, key, ts(ingested_at), run)
