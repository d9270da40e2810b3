"""Publish silver and gold only after their data tests have passed.

A release is a folder with silver, gold and the list of batches held back. Readers find it through
one small table that names the current release, so all three change for them in one step, and they
never see models that have not been tested.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.operators.batch_audit import held_back_batches
from eventstrata.operators.history import BATCH
from eventstrata.operators.quality import require_passing
from eventstrata.plans.medallion import store_models, stored_models, test_models
from eventstrata.sinks.tables import VersionedTable

HELD_BACK = "held_back_batches"


def publish_audited(bronze: DataFrame, warehouse: str) -> None:
    """Build silver and gold from the batches that pass all tests, test them and publish both.

    If a test fails nonetheless, DataTestFailure is raised and readers keep the previous release.
    """
    spark, release = bronze.sparkSession, f"{warehouse}/releases/{uuid.uuid4().hex}"
    held = VersionedTable(spark, f"{release}/{HELD_BACK}")
    held.replace(held_back_batches(bronze))
    batch = F.struct(*BATCH)
    kept = bronze.withColumn("batch", batch).join(held.read().select(batch.alias("batch")), "batch", "left_anti")
    store_models(spark, kept.select(*bronze.columns), release)
    require_passing(test_models(spark, release))
    VersionedTable(spark, f"{warehouse}/current").replace(spark.createDataFrame([(release,)], "release string"))


def published(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver, gold and the batches held back (with the tests they failed) of the current release."""
    release = VersionedTable(spark, f"{warehouse}/current").read().first().release
    return *stored_models(spark, release), VersionedTable(spark, f"{release}/{HELD_BACK}").read()
