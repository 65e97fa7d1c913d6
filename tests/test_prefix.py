"""Distributed ordered scans against brute force on small hand-built rows."""

import random

from pyspark.sql import functions as F

from tablelens.operators.prefix import global_rank, running_state_and_count


def test_global_rank_is_a_total_order(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("g")).repartition(5)
    ranked = global_rank(df, [F.desc("g"), F.asc("id")]).collect()
    expected = sorted(((r.g, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.g, r.id) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 501))


def test_running_state_and_count_matches_brute_force(spark):
    random.seed(13)
    steps = [(0, 0), (1, 1), (0, 1), (1, 0), (0, 1), (0, 1)]
    rows = [(k, p, *random.choice(steps), random.randint(0, 1)) for k in range(3) for p in range(1, 50)]
    df = spark.createDataFrame(rows, "k int, p int, s0 int, s1 int, e int")
    out = running_state_and_count(
        df, ["k"], "p", "s0", "s1", lambda st: ((st == 0) & (F.col("e") == 1)).cast("int"), "st", "n", block_size=4
    )
    got = {(r.k, r.p): (r.st, r.n) for r in out.collect()}
    for k in range(3):
        state, count = 0, 0
        for _, p, s0, s1, e in sorted(r for r in rows if r[0] == k):
            count += int(state == 0 and e == 1)
            assert got[(k, p)] == (state, count)
            state = s0 if state == 0 else s1


def test_a_key_with_nearly_all_rows_is_spread_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id < 100, 2, 1) as k", "cast(id as int) as p", "0 as s0", "1 as s1")
    by_key = rows.repartition("k")  # as a join on the key leaves them
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = running_state_and_count(
            by_key, ["k"], "p", "s0", "s1", lambda state: F.lit(1), "st", "n", block_size=500
        )
        largest = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert largest < 10_000
