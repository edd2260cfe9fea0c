"""Tests for lookup and as-of joins: correctness and partition balance under key skew."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.exchange import parse_ts, trade
from tradelens.operators.joins import lookup_join
from tradelens.operators.round_trips import round_trip_accounts
from tradelens.operators.sizing import estimate_hot_keys
from tradelens.operators.timeline import join_latest, join_next, with_neighbour


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_facts(spark):
    return spark.range(0, 60_000, numPartitions=32).selectExpr(
        "id", "if(id % 3 > 0, 7, id % 1000) AS user_id"
    )


def test_lookup_join_broadcasts_small_dimension(spark, skewed_facts, capsys):
    lookup_join(skewed_facts, spark.range(900).toDF("user_id"), "user_id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_join_salts_hot_key_for_large_dimension(
    spark, skewed_facts, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    users = spark.range(900).selectExpr("id AS user_id", "id * 2 AS level")
    assert [
        row.user_id for row in estimate_hot_keys(skewed_facts, ["user_id"]).collect()
    ] == [7]
    for how in ("inner", "left"):
        joined = lookup_join(skewed_facts, users, "user_id", how)
        assert sorted(joined.collect()) == sorted(
            skewed_facts.join(users, "user_id", how).collect()
        )
        assert max_partition_share(joined) < 0.2


def test_lookup_join_avoids_null_key_skew(spark, skewed_facts, as_if_large):
    facts = skewed_facts.withColumn("user_id", F.nullif("user_id", F.lit(7)))
    joined = lookup_join(
        facts,
        spark.range(900).selectExpr("id AS user_id", "id * 2 AS level"),
        "user_id",
        "left",
    )
    assert joined.count() == 60_000 and max_partition_share(joined) < 0.4


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="inner or a left"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def random_events(seed, count):
    rng = random.Random(seed)
    timestamps = [
        parse_ts("03-07 22:00") + timedelta(minutes=20 * rng.randint(0, 200))
        for _ in range(count)
    ]
    return [
        (event_id, rng.choice([1, 1, 1, 2, 3]), ts)
        for event_id, ts in enumerate(timestamps)
    ]


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize(
    ("join", "sign", "pick"), [(join_latest, 1, max), (join_next, -1, min)]
)
def test_asof_joins_match_brute_force(
    spark, request, configure, join, sign, pick, crowded
):
    if crowded:
        request.getfixturevalue("as_if_large")
        configure("spark.sql.shuffle.partitions", "64")
    rows = random_events(1, 300)
    events = random_events(2, 120)
    tolerance = timedelta(hours=7)
    joined = join(
        spark.createDataFrame(rows, "row_id bigint, user_id bigint, ts timestamp_ntz"),
        spark.createDataFrame(
            events, "event_id bigint, user_id bigint, seen timestamp_ntz"
        ),
        key="user_id",
        at="ts",
        order_by=["seen", "event_id"],
        within=tolerance,
    )
    expected = []
    for row_id, user_id, ts in rows:
        user_events = [
            (seen, event_id)
            for event_id, event_user_id, seen in events
            if event_user_id == user_id
        ]
        matches = [
            (seen, event_id)
            for seen, event_id in user_events
            if timedelta(0) <= sign * (ts - seen) <= tolerance
        ]
        expected.append((row_id, pick(matches)[1] if matches else None))
    assert sorted(joined.select("row_id", "event_id").collect()) == expected


def test_asof_join_avoids_skew_for_single_user_day(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    ts_expr = "TIMESTAMP_NTZ '2026-06-01' + id * INTERVAL 1 SECOND AS ts"
    per_second_df = spark.range(86_400).selectExpr("1 AS user_id", ts_expr)
    hourly_df = per_second_df.where("minute(ts) + second(ts) = 0").toDF(
        "user_id", "seen"
    )
    joined = join_latest(
        per_second_df, hourly_df, "user_id", "ts", ["seen"], timedelta(days=1)
    )
    assert joined.where("hour(seen) = hour(ts)").count() == 86_400
    assert max_partition_share(joined) < 0.2


@pytest.mark.parametrize(("join", "event_id"), [(join_latest, 4_999), (join_next, 0)])
def test_asof_joins_avoid_skew_for_identical_timestamps(
    spark, as_if_large, configure, join, event_id
):
    configure("spark.sql.shuffle.partitions", "16")
    burst = spark.range(20_000).selectExpr(
        "id", "1 AS user_id", "TIMESTAMP_NTZ '2026-06-01 12:00' AS ts"
    )
    events = burst.where("id < 5000").toDF("event_id", "user_id", "seen")
    joined = join(burst, events, "user_id", "ts", ["seen", "event_id"])
    assert joined.groupBy("event_id").count().collect() == [(event_id, 20_000)]
    assert max_partition_share(joined.where("event_id >= 0")) < 0.2


def test_round_trips_in_burst_match_brute_force(exchange, as_if_large):
    rng = random.Random(4)
    burst = [
        (rng.randint(0, 2400), "SELL" if rng.random() < 0.03 else "BUY")
        for _ in range(500)
    ]
    rows = [
        trade(i, ts=parse_ts("06-01 12:00") + timedelta(seconds=t), side=side)
        for i, (t, side) in enumerate(burst)
    ]
    expected = sum(
        any(side2 != side and abs(t2 - t) <= 60 for t2, side2 in burst)
        for t, side in burst
    )
    accounts = round_trip_accounts(
        exchange(fact_trade=rows).trades.repartition(8, "trade_id")
    )
    assert 0 < expected < 500 and accounts.select(
        "trades", "reversed_trades"
    ).collect() == [(500, expected)]


@pytest.mark.parametrize("step", [-1, 1])
def test_lag_and_lead_within_and_across_time_buckets(spark, as_if_large, step):
    events = sorted(
        {(user_id, ts): i for i, user_id, ts in random_events(3, 90)}.items()
    )
    df = spark.createDataFrame(
        [(*key, value) for key, value in events],
        "user_id int, ts timestamp_ntz, id int",
    )
    actual = dict(
        with_neighbour(df, "user_id", "ts", "id", "other", step)
        .select("id", "other")
        .collect()
    )
    for index, ((user_id, _), event_id) in enumerate(events):
        neighbour = events[index + step] if 0 <= index + step < len(events) else None
        assert actual[event_id] == (
            neighbour[1] if neighbour and neighbour[0][0] == user_id else None
        )
