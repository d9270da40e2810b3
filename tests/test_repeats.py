"""Events that come once are told from those that come again, and only the latter are shuffled. Rows are made up."""

import random

from helpers import bronze_row

from eventstrata.operators.models import silver_events
from eventstrata.operators.repeats import event_bitmap, repeated_bitmap, sift
from eventstrata.plans.upkeep import changes
from eventstrata.schemas import BRONZE_SCHEMA


def long_rows(spark, ids, day=1):
    """Bronze rows with payloads of 2,000 random digits, which hardly compress."""
    rng = random.Random(day)
    return spark.createDataFrame([bronze_row(i, "a", None, f"{rng.getrandbits(6640):02000d}", "k", f"2026-01-{day:02d} 00:00:00") for i in ids], BRONZE_SCHEMA)


def shuffled_so_far(spark):
    """Bytes that the session has written to shuffles."""
    sc = spark.sparkContext
    doubles, states = sc._gateway.new_array(sc._jvm.double, 0), sc._jvm.java.util.ArrayList()
    stages = sc._jsc.sc().statusStore().stageList(states, False, False, doubles, states)
    return sum(s.shuffleWriteBytes() for s in sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages))


def shuffled_bytes(spark, df):
    """Bytes that computing ``df`` writes to shuffles."""
    before = shuffled_so_far(spark)
    df.write.format("noop").mode("overwrite").save()
    return shuffled_so_far(spark) - before


def test_rows_are_parted_by_whether_their_event_comes_again(spark):
    rows = spark.createDataFrame([(i,) for i in ["hot"] * 50 + [None, None, "twice", "twice", ""] + [f"e{i}" for i in range(500)]], "event_id string")
    again, once = ([r.event_id for r in part.collect()] for part in sift(rows, repeated_bitmap(rows)))
    assert sorted(again, key=str) == [None, None, *["hot"] * 50, "twice", "twice"]
    assert sorted(once) == sorted(["", *(f"e{i}" for i in range(500))])
    found, others = sift(rows, event_bitmap(rows.where("event_id = 'e7' OR event_id IS NULL")))
    assert sorted((r.event_id for r in found.collect()), key=str) == [None, None, "e7"] and others.count() == rows.count() - 3


def test_rows_of_single_events_stay_where_they_are(spark):
    old, new = long_rows(spark, [f"e{i}" for i in range(600)]), long_rows(spark, ["e5", *(f"n{i}" for i in range(600))], day=2)
    payload = 600 * 800  # bytes, if well compressed
    assert shuffled_bytes(spark, silver_events(old)) < payload / 4
    assert shuffled_bytes(spark, changes(old, new)) < payload / 4
