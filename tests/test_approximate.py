import datetime
import math
import os
import unicodedata

from eventstrata.jobs import audits


def _exact_rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return ranks and min(abs(r - target) for r in ranks) <= tolerance


def test_lag_percentiles_within_rank_tolerance(spark, small):
    got = {r.event_type: r for r in audits.ingest_lag_percentiles(spark, small).collect()}
    from eventstrata.jobs.models import silver_events

    silver = silver_events(spark, small).where("event_ts IS NOT NULL").toPandas()
    silver["lag"] = (silver["ingested_at"] - silver["event_ts"]).dt.total_seconds()
    for etype, group in silver.groupby("event_type", dropna=False):
        row = got[None if isinstance(etype, float) else etype]
        lags = list(group["lag"])
        assert row.n == len(lags)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _exact_rank_ok(lags, q, value, max(1, 0.01 * len(lags)))


def test_task_duration_percentiles(spark, small):
    runs = spark.read.parquet(os.path.join(small, "task_runs.parquet")).toPandas()
    ok = runs[(runs.state == "success") & runs.started_at.notna() & runs.ended_at.notna()]
    got = {r.task_id: r for r in audits.task_duration_percentiles(spark, small).collect()}
    for task, group in ok.groupby("task_id"):
        durations = list((group.ended_at - group.started_at).dt.total_seconds())
        tolerance = 1 if len(durations) < 100 else 0.01 * len(durations)
        assert got[task].n == len(durations)
        assert _exact_rank_ok(durations, 0.5, got[task].p50, tolerance)
        assert _exact_rank_ok(durations, 0.95, got[task].p95, tolerance)


def test_distinct_ids_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    small = os.path.join(data_root, "sf0.1")

    bronze = spark.read.parquet(os.path.join(small, "bronze_events.parquet"))
    exact = {
        (r["d"], r["event_type"]): (r["n"], r["rows"])
        for r in bronze.where("event_ts IS NOT NULL")
        .groupBy(F.to_date("event_ts").alias("d"), "event_type")
        .agg(F.count_distinct("event_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = audits.distinct_events_approx(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.event_date, r.event_type)]
        assert abs(r.approx_ids - n) <= 0.05 * n and r.n_rows == rows


def test_event_type_variants_match_python(spark, small):
    bronze = spark.read.parquet(os.path.join(small, "bronze_events.parquet")).toPandas()
    counts = bronze["event_type"].dropna().value_counts().to_dict()
    normal = {t: unicodedata.normalize("NFKC", t).strip().casefold() for t in counts}
    groups = {}
    for t, n in normal.items():
        groups.setdefault(n, []).append(t)
    expected = sorted((t, normal[t], counts[t]) for t in counts if len(groups[normal[t]]) >= 2)
    got = sorted(tuple(r) for r in audits.event_type_variants(spark, small).collect())
    assert got == expected


def _lower_median(values):
    ordered = sorted(values)
    return float(ordered[math.ceil(0.5 * len(ordered)) - 1])


def test_event_volume_anomalies_match_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bronze = spark.read.parquet(os.path.join(folder, "bronze_events.parquet")).where("event_ts IS NOT NULL")
    daily = {}
    for r in bronze.select("event_id", "event_type", "event_ts").collect():
        daily.setdefault((r.event_ts.date(), r.event_type), set()).add(r.event_id)
    per_type = {}
    for (day, etype), ids in daily.items():
        per_type.setdefault(etype, []).append(len({i for i in ids if i is not None}))
    got = {(r.event_date, r.event_type): r for r in audits.event_volume_anomalies(spark, folder).collect()}
    assert set(got) == set(daily)
    for (day, etype), ids in daily.items():
        counts = per_type[etype]
        median = _lower_median(counts)
        mad = _lower_median([abs(c - median) for c in counts]) * 1.4826
        n = len({i for i in ids if i is not None})
        far = abs(n - median) / mad > 3.5 if mad > 0 else n != median
        row = got[(day, etype)]
        assert (row.n_events, row.median_events) == (n, median)
        assert (row.n_days, row.is_anomaly) == (len(counts), far)


def test_types_seen_on_few_days_are_judged_too(spark):
    from eventstrata.operators.audits import event_volume_anomalies

    # made-up volumes of one type: 2, 2 and 9 events on three days
    rows = [(f"{day}-{i}", "new", datetime.datetime(2026, 1, day)) for day, n in ((1, 2), (2, 2), (3, 9)) for i in range(n)]
    found = event_volume_anomalies(spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp_ntz"))
    assert {r.event_date.day: (r.n_days, r.is_anomaly) for r in found.collect()} == {1: (3, False), 2: (3, False), 3: (3, True)}


def test_normalized_gold_adds_spellings_together(spark, data_root):
    from eventstrata.jobs.models import gold_event_type_metrics, gold_normalized_type_metrics

    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        expected = {}
        for r in gold_event_type_metrics(spark, tables).collect():
            key = None if r.event_type is None else unicodedata.normalize("NFKC", r.event_type).strip().casefold()
            n, count, first, last = expected.get(key, (0, 0, None, None))
            firsts = [t for t in (first, r.first_event_ts) if t is not None]
            lasts = [t for t in (last, r.last_event_ts) if t is not None]
            expected[key] = (
                n + (r.event_type is not None),
                count + r.event_count,
                min(firsts) if firsts else None,
                max(lasts) if lasts else None,
            )
        got = {r.normal_type: tuple(r)[1:] for r in gold_normalized_type_metrics(spark, tables).collect()}
        assert got == expected
