"""The ingest jobs over the delivered-files table, checked against a plain Python ingest.

The Python version reads every body with the csv module, checks timestamps field by field and
builds the expected bronze rows one file at a time, the way the ingest task is specified.
"""

import csv
import io
import datetime
import re

import pytest
from helpers import reference_records, rows_of

from eventstrata.jobs import ingest, models, streams
from eventstrata.operators.models import event_type_metrics, silver_events
from eventstrata.operators.quality import default_data_tests

TS = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\Z")


def strict_ts(text):
    """The strictly parsed event time of a text, or None."""
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        return datetime.datetime(y, mo, d, h, mi, s) if y >= 1 else None
    except ValueError:
        return None


def raw_key(target, at):
    prefix = "dev/dev_local/raw/sample_events" if target == "dev" else "raw/sample_events"
    return f"{prefix}/load_date={at:%Y-%m-%d}/sample_events_{at:%Y%m%dT%H%M%S%f}.csv"


def python_ingest(files):
    """Per-file verdicts and the appended bronze rows, computed without Spark."""
    verdicts, appended = {}, []
    for f in sorted(files, key=lambda r: (r.arrived_at, r.file_id)):
        body = bytes(f.body)
        try:
            body.decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        records = reference_records(f.file_id, body)
        missing = sum(1 for r in records if any(v is None for v in r[2:]))
        bad = sum(1 for r in records if r[4] is not None and strict_ts(r[4]) is None)
        accepted = utf8 and len(records) > 0 and missing == 0 and bad == 0
        verdicts[f.file_id] = (f.file_id, len(records), missing, bad, accepted)
        if accepted:
            key = raw_key(f.target, f.arrived_at)
            run = f.run_id if f.run_id is not None else "unknown"
            for r in records:
                appended.append((r[2], r[3], strict_ts(r[4]), r[5], key, f.arrived_at, run, f.target == "dev"))
    return verdicts, appended


@pytest.fixture(scope="module")
def expected(spark, small):
    files = spark.read.parquet(f"{small}/batch_files.parquet").collect()
    verdicts, appended = python_ingest(files)
    base = [tuple(r) + (False,) for r in spark.read.parquet(f"{small}/bronze_events.parquet").collect()]
    return verdicts, sorted(base + appended, key=repr)


def test_batch_validate_matches_python(spark, small, expected):
    verdicts, _ = expected
    assert rows_of(ingest.batch_validate(spark, small)) == sorted(verdicts.values(), key=repr)


def test_bronze_append_matches_python(spark, small, expected):
    _, bronze = expected
    assert rows_of(ingest.bronze_append(spark, small)) == bronze


def test_widened_bronze_keeps_other_columns(spark, data_root):
    """Each loaded row has its record's other columns; without them it is that of a plain ingest."""
    tables = f"{data_root}/sf0.1"
    files = spark.read.parquet(f"{tables}/batch_files.parquet").collect()
    verdicts, loaded = python_ingest(files)
    extras = []
    for f in sorted(files, key=lambda r: (r.arrived_at, r.file_id)):
        if verdicts[f.file_id][4]:
            header, *records = [r for r in csv.reader(io.StringIO(bytes(f.body).decode(), newline="")) if r]
            last = {n: i for i, n in enumerate(header) if n not in ("event_id", "event_type", "event_ts", "payload")}
            extras += [tuple((n, r[last[n]] if last[n] < len(r) else None) for n in sorted(last)) for r in records]
    got = ingest.bronze_schema_evolution(spark, tables)
    assert any(extras) and rows_of(got.where("extra_fields IS NOT NULL")) == sorted(((*r, x) for r, x in zip(loaded, extras, strict=True)), key=repr)
    stored = spark.read.parquet(f"{tables}/bronze_events.parquet")
    kept = got.where("extra_fields IS NULL").select(*stored.columns)
    assert kept.count() == stored.count() and kept.exceptAll(stored).isEmpty()


def test_restart_and_stream_end_as_the_batch_ingest(spark, small, expected):
    _, bronze = expected
    assert rows_of(ingest.ingest_restart(spark, small)) == bronze
    assert rows_of(streams.stream_file_ingest(spark, small)) == bronze


def test_dag_run_reports_tests_over_final_prod_bronze(spark, small, expected):
    _, bronze = expected
    schema = spark.read.parquet(f"{small}/bronze_events.parquet").schema
    prod = spark.createDataFrame([r[:7] for r in bronze if not r[7]], schema)
    silver = silver_events(prod)
    want = rows_of(default_data_tests(silver, event_type_metrics(silver)))
    assert rows_of(models.medallion_dag_run(spark, small)) == want


def test_raw_zone_range_read_matches_python(spark, small):
    first, last = datetime.date.fromisoformat(ingest.RANGE_FIRST_DAY), datetime.date.fromisoformat(ingest.RANGE_LAST_DAY)
    expected = []
    for f in spark.read.parquet(f"{small}/batch_files.parquet").collect():
        key = raw_key(f.target, f.arrived_at)
        if key.startswith(ingest.RANGE_PREFIX + "/load_date=") and first <= f.arrived_at.date() <= last:
            expected += [(key,) + r[1:] for r in reference_records(f.file_id, bytes(f.body))]
    got = rows_of(ingest.raw_zone_range_read(spark, small))
    assert got == sorted(expected, key=repr)
    assert got


@pytest.fixture(scope="module")
def scanned(spark, small):
    out = []
    for f in spark.read.parquet(f"{small}/batch_files.parquet").collect():
        out += reference_records(f.file_id, bytes(f.body))
    return out


def test_event_ts_parse_matches_python(spark, small, scanned):
    expected = sorted(((r[0], r[1], strict_ts(r[4]), strict_ts(r[4]) is not None) for r in scanned), key=repr)
    assert rows_of(ingest.event_ts_parse(spark, small)) == expected


def test_rejected_rows_match_python(spark, small, scanned):
    expected = []
    for r in scanned:
        if any(v is None for v in r[2:]):
            expected.append((r[0], r[1], "missing_field", r[4]))
        elif r[4] is not None and strict_ts(r[4]) is None:
            expected.append((r[0], r[1], "bad_ts", r[4]))
    assert rows_of(ingest.rejected_rows_locate(spark, small)) == sorted(expected, key=repr)


def test_ingest_results_match_python(spark, small, expected):
    verdicts, _ = expected
    files = {f.file_id: f for f in spark.read.parquet(f"{small}/batch_files.parquet").collect()}
    want = sorted(
        (i, raw_key(f.target, f.arrived_at), f.target == "dev", verdicts[i][4], verdicts[i][1] if verdicts[i][4] else 0)
        for i, f in files.items()
    )
    assert rows_of(ingest.ingest_sample_events(spark, small)) == sorted(want, key=repr)


def test_incremental_upkeep_equals_python_rebuild(spark, small, expected):
    from test_configured_tests import python_gold, python_silver

    _, bronze = expected
    names = ["event_id", "event_type", "event_ts", "payload", "raw_object_key", "ingested_at", "dag_run_id"]
    prod = [dict(zip(names, r[:7])) for r in bronze if not r[7]]
    silver = python_silver(prod)
    want_silver = sorted((tuple(r[n] for n in names) for r in silver), key=repr)
    assert rows_of(models.silver_incremental_merge(spark, small)) == want_silver
    gold_names = ["event_type", "event_count", "first_event_ts", "last_event_ts"]
    want_gold = sorted((tuple(g[n] for n in gold_names) for g in python_gold(silver)), key=repr)
    assert rows_of(models.gold_incremental_refresh(spark, small)) == want_gold
