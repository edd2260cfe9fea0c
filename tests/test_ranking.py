"""Compare distributed ranks, quantiles and ntiles with sort-based reference results."""

import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelens.operators.quantiles import exact_quantiles, with_ntiles
from tradelens.operators.ranking import with_rank, with_running_totals


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def values():
    """Return rows with skewed groups, many ties, mixed signs and decimals indistinguishable at double precision."""
    rng = random.Random(5)
    pool = [Decimal(0)] * 20 + [
        Decimal(10**15) + Decimal(step).scaleb(-8) for step in range(20)
    ]
    pool += [Decimal(rng.randint(-(10**12), 10**12)).scaleb(-8) for _ in range(40)]
    return [
        (key, rng.choice(["big"] * 8 + ["small", None]), rng.choice(pool))
        for key in rng.sample(range(10**6), 700)
    ]


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(values, "id bigint, team string, value decimal(38,8)")


def test_running_totals_accumulate_across_range_partitions(rows, values, as_if_large):
    result = with_running_totals(
        rows,
        [F.desc("value"), "id"],
        {"place": F.lit(1), "so_far": F.col("value")},
        ["team"],
    )
    actual = {
        row.id: (row.place, row.so_far, row.so_far_total) for row in result.collect()
    }
    for team in ("big", "small", None):
        team_rows = sorted(
            (row for row in values if row[1] == team), key=lambda row: (-row[2], row[0])
        )
        sums = list(itertools.accumulate(row[2] for row in team_rows))
        assert [actual[row[0]] for row in team_rows] == [
            (rank, total, sums[-1]) for rank, total in enumerate(sums, 1)
        ]


def test_ranking_distributes_sort_across_partitions(spark, as_if_large):
    ranked = with_rank(spark.range(4000).withColumn("tied", F.lit(1)), ["tied", "id"])
    assert ranked.where("rank != id + 1").isEmpty()
    assert (
        ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_quantiles_are_exact(rows, values, either_path):
    probabilities = {"low": 0.07, "median": 0.5, "high": 0.95, "top": 1.0}
    actual = {
        row.team: row
        for row in exact_quantiles(rows, "value", probabilities, by=["team"]).collect()
    }
    for team in ("big", "small", None):
        sorted_values = sorted(row[2] for row in values if row[1] == team)
        for name, probability in probabilities.items():
            assert (
                actual[team][name]
                == sorted_values[
                    math.ceil(Fraction(str(probability)) * len(sorted_values)) - 1
                ]
            )


def test_ntiles_match_builtin_ntile(rows, either_path):
    result = with_ntiles(rows, {"up": F.col("value"), "down": -F.col("id")}, "id", 7)
    comparison = result.select(
        F.col("up") == F.ntile(7).over(Window.orderBy("value", "id")),
        F.col("down") == F.ntile(7).over(Window.orderBy(F.desc("id"))),
    )
    assert comparison.distinct().collect() == [(True, True)]


@pytest.mark.parametrize(
    "expected", [[1], [1, 2, 3], [1, 2, 3, 4, 5], [1, 1, 2, 2, 3, 4, 5]]
)
def test_ntiles_break_ties_by_id(spark, expected):
    result = with_ntiles(spark.range(len(expected)), {"tile": F.lit(3)}, "id", 5)
    assert [row.tile for row in result.orderBy("id").collect()] == expected


def test_ntile_is_null_for_null_measure(spark):
    result = with_ntiles(
        spark.range(6), {"tile": F.when(F.col("id") >= 2, F.col("id"))}, "id", 2
    )
    assert [row.tile for row in result.orderBy("id").collect()] == [
        None,
        None,
        1,
        1,
        2,
        2,
    ]
