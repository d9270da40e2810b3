"""Properties: random CSV bodies scan as Python's csv module reads them, and the models do not
depend on how bronze is partitioned or on the session time zone."""

import os

from helpers import reference_records, rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventstrata.operators.models import event_type_metrics, silver_events
from eventstrata.sources.csv_records import scan_csv

# Pieces of made-up CSV text, weighted toward the characters that matter to the dialect.
PIECES = st.sampled_from(
    ["event_id", "event_type", "event_ts", "payload", "Event_ID", ",", ",", '"', '""', "\n", "\r\n",
     "\r", " ", "x", "\\", "\u00e9", "\ufeff", "2026-01-02 03:04:05", ""]
)
TEXT = st.lists(PIECES, max_size=40).map("".join)
HEADERS = st.permutations(["event_id", "event_type", "event_ts", "payload", "extra"]).map(",".join)
BODY = st.tuples(st.one_of(HEADERS, TEXT), TEXT).map(lambda p: (p[0] + "\n" + p[1]).encode("utf-8"))
INVALID = st.binary(max_size=30).map(lambda b: b"event_id,event_type,event_ts,payload\n" + b + b"\xff")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.one_of(BODY, INVALID), min_size=1, max_size=6))
def test_random_bodies_scan_as_python_csv(spark, bodies):
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id BIGINT, body BINARY")
    expected = sorted((r for i, b in enumerate(bodies) for r in reference_records(i, b)), key=repr)
    assert sorted((tuple(r) for r in scan_csv(files).collect()), key=repr) == expected


def test_models_ignore_partitioning_and_time_zone(spark, data_root):
    bronze = spark.read.parquet(os.path.join(data_root, "odd", "bronze_events.parquet"))
    baseline_silver = rows_of(silver_events(bronze))
    baseline_gold = rows_of(event_type_metrics(silver_events(bronze)))
    for zone, layout in (
        ("America/New_York", bronze.repartition(7)),
        ("Asia/Kolkata", bronze.repartition(3, "event_type")),
        ("UTC", bronze.coalesce(1)),
    ):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert rows_of(silver_events(layout)) == baseline_silver
            assert rows_of(event_type_metrics(silver_events(layout))) == baseline_gold
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
