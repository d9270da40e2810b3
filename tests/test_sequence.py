"""Global numbering and running sums, checked against plain Python under AQE coalescing."""

import random

from pyspark.sql import functions as F


from eventstrata.operators.sequence import number_rows, running_max, running_sums


def test_running_values_survive_partition_coalescing(spark):
    rng = random.Random(7)
    # Made-up rows: distinct order keys, values skewed so partitions differ a lot in size.
    keys = rng.sample(range(1_000_000), 5000)
    rows = [(k, (1000 if i % 97 == 0 else rng.randint(-3, 3)), rng.choice([None, rng.randint(0, 10**6)])) for i, k in enumerate(keys)]
    settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.createDataFrame(rows, "k BIGINT, v BIGINT, m BIGINT").repartition(13)
        used = df.orderBy("k").select(F.spark_partition_id().alias("p")).distinct().count()
        assert 1 < used < 200, used
        numbered = number_rows(df, ["k"], "seq")
        sums = running_sums(df, ["k"], {"v": "v_sum"}, exclusive=True)
        maxes = running_max(df, ["k"], "m", "m_max")
        got_seq = {r.k: r.seq for r in numbered.collect()}
        got_sum = {r.k: r.v_sum for r in sums.collect()}
        got_max = {r.k: r.m_max for r in maxes.collect()}
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    total, best = 0, None
    for i, (k, v, m) in enumerate(sorted(rows)):
        assert got_seq[k] == i + 1
        assert got_sum[k] == total
        total += v
        best = m if best is None else (best if m is None else max(best, m))
        assert got_max[k] == best
