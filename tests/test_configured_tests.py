"""The tests task over configured test specifications, checked against a plain Python version."""

import os

import pytest

from eventstrata.jobs import models

RANK = ["ingested_at", "event_ts", "raw_object_key", "dag_run_id", "event_type", "payload"]


def python_silver(bronze):
    best = {}
    for r in bronze:
        key = tuple((r[c] is not None, r[c]) for c in RANK)
        if r["event_id"] not in best or key > best[r["event_id"]][0]:
            best[r["event_id"]] = (key, r)
    return [r for _, r in best.values()]


def python_gold(silver):
    groups = {}
    for r in silver:
        groups.setdefault(r["event_type"], []).append(r["event_ts"])
    out = []
    for etype, times in groups.items():
        present = [t for t in times if t is not None]
        out.append(
            {
                "event_type": etype,
                "event_count": len(times),
                "first_event_ts": min(present) if present else None,
                "last_event_ts": max(present) if present else None,
            }
        )
    return out


def column_of(rows_model, name):
    names = rows_model[1]
    return next(n for n in names if n.lower() == name.strip().lower())


def failures(spec, tables):
    rows, names = tables[spec["model"].strip().lower()]
    col = column_of((rows, names), spec["column_name"])
    values = [r[col] for r in rows]
    kind = spec["kind"]
    if kind == "not_null":
        return sum(v is None for v in values)
    if kind == "unique":
        seen = {}
        for v in values:
            if v is not None:
                seen[v] = seen.get(v, 0) + 1
        return sum(1 for n in seen.values() if n > 1)
    if kind == "relationships":
        model, column = spec["arg"].rsplit(".", 1)
        parent_rows, parent_names = tables[model.strip().lower()]
        parent_col = column_of((parent_rows, parent_names), column)
        parents = {r[parent_col] for r in parent_rows if r[parent_col] is not None}
        return sum(1 for v in values if v is not None and v not in parents)
    if kind == "reconcile_count":
        counted, _ = tables[spec["arg"].strip().lower()]
        return abs(sum(v for v in values if v is not None) - len(counted))
    raise ValueError(kind)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_python(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    bronze_df = spark.read.parquet(os.path.join(tables_dir, "bronze_events.parquet"))
    bronze = [r.asDict() for r in bronze_df.collect()]
    silver = python_silver(bronze)
    gold = python_gold(silver)
    tables = {
        "bronze_sample_events": (bronze, bronze_df.columns),
        "silver_sample_events": (silver, bronze_df.columns),
        "gold_event_type_metrics": (gold, ["event_type", "event_count", "first_event_ts", "last_event_ts"]),
    }
    expected = []
    for spec in spark.read.parquet(os.path.join(tables_dir, "test_specs.parquet")).collect():
        n = failures(spec.asDict(), tables)
        status = "pass" if n == 0 else ("warn" if spec["severity"] == "warn" else "fail")
        expected.append((spec["test_id"], n, status))
    got = sorted(tuple(r) for r in models.test_medallion_models(spark, tables_dir).collect())
    assert got == sorted(expected)
