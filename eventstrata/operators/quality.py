"""Data tests over bronze, silver and gold.

Each test yields a failure count; zero means it passes. The default suite checks keys and
references of silver and gold. Tests run as aggregations that Spark evaluates with partial
(map-side) aggregation; the small per-test results are unioned into one report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstrata.session import checkpoint_root

# The default suite, in report order.
DEFAULT_TESTS = [
    "not_null_silver_event_id",
    "not_null_silver_event_type",
    "not_null_silver_event_ts",
    "not_null_gold_event_type",
    "unique_silver_event_id",
    "unique_gold_event_type",
    "relationships_silver_event_type",
    "reconcile_gold_event_count",
]


def not_null_failures(table: DataFrame, column: str) -> DataFrame:
    """One row, one column ``failures``: rows where ``column`` is null."""
    return table.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures"))


def unique_failures(table: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` occurring more than once."""
    dupes = (
        table.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str, rows: Column | None = None) -> DataFrame:
    """Child rows with a non-null ``column`` value that occurs nowhere in the parent column.

    The child is first reduced to one count per value (a partial aggregation), so only the
    distinct values meet the parent in the anti join. If the child holds counts already, ``rows``
    is how many rows each of its rows stands for.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.sum(F.lit(1) if rows is None else rows).alias("n"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    orphans = per_value.join(parents, ["value"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures"))


def reconcile_failures(table: DataFrame, column: str, counted: DataFrame, rows: Column | None = None) -> DataFrame:
    """Absolute difference between the sum of ``column`` and the row count of ``counted``.

    Both sides become rows of one union (the column's values, and a 1 per counted row) that a
    single aggregation reduces, so each table is read once and partially aggregated. If ``counted``
    holds counts already, ``rows`` is how many rows each of its rows stands for.
    """
    values = table.select(F.col(column).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("c"))
    ones = counted.select(F.lit(0).cast("bigint").alias("s"), (F.lit(1) if rows is None else rows).cast("bigint").alias("c"))
    total = F.coalesce(F.sum("s"), F.lit(0)) - F.coalesce(F.sum("c"), F.lit(0))
    return values.unionByName(ones).agg(F.abs(total).cast("bigint").alias("failures"))


def _named(name: str, result: DataFrame) -> DataFrame:
    return result.select(F.lit(name).alias("test_name"), F.col("failures").cast("bigint"))


def default_data_tests(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The eight default tests of silver and gold, one row of (test_name, failures) each.

    Silver is read once for its counts per event type, which are stored as they are far smaller and
    serve all tests of silver but the one for unique ids.
    """
    checkpoint_root(silver.sparkSession)
    types = silver.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_id").isNull()).alias("null_ids"),
        F.count_if(F.col("event_ts").isNull()).alias("null_times"),
    ).checkpoint()
    total = lambda counts: F.coalesce(F.sum(counts), F.lit(0)).cast("bigint")
    nulls = types.agg(
        total(F.col("null_ids")).alias("not_null_silver_event_id"),
        total(F.when(F.col("event_type").isNull(), F.col("n"))).alias("not_null_silver_event_type"),
        total(F.col("null_times")).alias("not_null_silver_event_ts"),
    )
    silver_nulls = nulls.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("test_name"), F.col(n).alias("failures"))
                    for n in DEFAULT_TESTS[:3]
                ]
            )
        )
    )
    parts = [
        silver_nulls,
        _named("not_null_gold_event_type", not_null_failures(gold, "event_type")),
        _named("unique_silver_event_id", unique_failures(silver, "event_id")),
        _named("unique_gold_event_type", unique_failures(gold, "event_type")),
        _named(
            "relationships_silver_event_type",
            relationship_failures(types, "event_type", gold, "event_type", F.col("n")),
        ),
        _named("reconcile_gold_event_count", reconcile_failures(gold, "event_count", types, F.col("n"))),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _resolve(columns: list[str], name: str) -> str:
    for c in columns:
        if c.lower() == name.strip().lower():
            return c
    raise ValueError(f"Unknown column {name!r}; columns are {columns}")


def _status(failures, severity):
    """'pass' when there are no failures, else 'warn' for severity 'warn', else 'fail'."""
    return (
        F.when(failures == 0, F.lit("pass"))
        .when(F.lit(severity == "warn"), F.lit("warn"))
        .otherwise(F.lit("fail"))
    )


def _verdict(test_id, failures, severity):
    return F.struct(
        F.lit(test_id).cast("bigint").alias("test_id"),
        failures.cast("bigint").alias("failures"),
        _status(failures, severity).alias("status"),
    )


def run_configured_tests(specs: list[dict], models: dict[str, DataFrame]) -> DataFrame:
    """Run test specifications against named models; one row of (test_id, failures, status).

    ``specs`` are the rows of a test specification table: test_id, model, column_name, kind,
    arg and severity. The table is small and fixed, so it is read on the driver. All not-null
    tests of one model share a single aggregation pass; every other test is one aggregation
    job over its model. Model and column names match ignoring case. status is 'pass' when
    failures is 0, else 'warn' for severity 'warn', else 'fail'. A test listed twice runs twice.
    """
    lowered = {k.lower(): v for k, v in models.items()}
    spark = next(iter(models.values())).sparkSession
    parts = []
    not_null: dict[str, list[tuple[dict, str]]] = {}
    for spec in specs:
        model = spec["model"].strip().lower()
        table = lowered[model]
        column = _resolve(table.columns, spec["column_name"])
        kind = spec["kind"]
        if kind == "not_null":
            not_null.setdefault(model, []).append((spec, column))
            continue
        if kind == "unique":
            result = unique_failures(table, column)
        elif kind == "relationships":
            ref_model, ref_column = spec["arg"].rsplit(".", 1)
            parent = lowered[ref_model.strip().lower()]
            result = relationship_failures(table, column, parent, _resolve(parent.columns, ref_column))
        elif kind == "reconcile_count":
            result = reconcile_failures(table, column, lowered[spec["arg"].strip().lower()])
        else:
            raise ValueError(f"Unknown test kind {kind!r}")
        parts.append(result.select(F.inline(F.array(_verdict(spec["test_id"], F.col("failures"), spec.get("severity"))))))
    for model, tests in not_null.items():
        columns = sorted({column for _, column in tests})
        counts = lowered[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)]
        )
        verdicts = [
            _verdict(spec["test_id"], F.col(f"nulls_{columns.index(column)}"), spec.get("severity"))
            for spec, column in tests
        ]
        parts.append(counts.select(F.inline(F.array(*verdicts))))
    if not parts:
        return spark.createDataFrame([], "test_id BIGINT, failures BIGINT, status STRING")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _fails(row: dict) -> bool:
    """A report row fails: status 'fail', or, in a report without status, any failures."""
    if row.get("status") is not None:
        return row["status"] == "fail"
    return (row.get("failures") or 0) > 0


class DataTestFailure(RuntimeError):
    """Raised when a test run has a failing test; carries the materialised report rows."""

    def __init__(self, rows):
        self.rows = rows
        failing = [r for r in rows if _fails(r)]
        super().__init__(f"{len(failing)} data test(s) failed: {failing}")


def require_passing(report: DataFrame) -> list:
    """Collect a (small) test report and raise DataTestFailure when any test fails.

    A row fails when its status is 'fail' ('warn' does not fail a run) or, for a report
    without a status column, when its failure count is above zero.
    """
    rows = [r.asDict() for r in report.collect()]
    if any(_fails(r) for r in rows):
        raise DataTestFailure(rows)
    return rows
