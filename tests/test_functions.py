import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tradelens.functions import dates, money, stats


def round_half_away(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize("places", [1, 2, 4, 8])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(500):
        # Generate numerators on a rounding boundary and one unit to either side, in units of 1e-8.
        divisor = rng.choice([1, -1]) * rng.randint(1, 10 ** rng.randint(1, 19))
        midpoint = divisor * (2 * rng.randint(-(10**6), 10**6) + 1) // (2 * 10**places)
        pairs += [
            (Decimal(midpoint + offset).scaleb(-8), Decimal(divisor).scaleb(-8))
            for offset in (-1, 0, 1)
        ]
    df = spark.createDataFrame(pairs, "n decimal(38,8), d decimal(38,8)")
    for n, d, quotient in df.select(
        "*", money.rounded_ratio("n", "d", places)
    ).collect():
        assert Fraction(quotient) == round_half_away(Fraction(n) / Fraction(d), places)


def test_division_by_zero_returns_null(spark):
    one, zero = F.lit(1), F.lit(0)
    quotients = [
        money.rounded_ratio(one, zero, 2),
        money.rounded_percent(one, zero),
        money.percent(one, zero),
    ]
    assert spark.range(1).select(*quotients).first() == (None, None, None)


def test_exact_subtract_preserves_eight_decimal_places(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00000003"), Decimal("1"))], "a decimal(38,8), b decimal(38,8)"
    )
    assert df.select(money.exact_subtract("a", "b")).first()[0] == Decimal("0.00000003")


def test_p_value_matches_erfc(spark):
    z_scores = [i / 10 for i in range(-120, 121)] + [1e6]
    for z, p in (
        spark.createDataFrame(z_scores, "double")
        .select("*", stats.two_sided_p_value("value"))
        .collect()
    ):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-13)
    assert (
        spark.range(1)
        .select(stats.two_sided_p_value(F.lit(None).cast("double")))
        .first()[0]
        is None
    )


@pytest.mark.parametrize("constant", [0.1, 1.0, 12345.6789])
def test_constant_column_has_zero_stddev_across_partitions(spark, constant):
    df = spark.range(0, 343, numPartitions=7).withColumn(
        "value", F.when(F.col("id") >= 0, constant)
    )
    assert df.agg(stats.mean_and_stddev(F.col("value"))).first()[0] == (constant, 0.0)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_ts = F.expr("TIMESTAMP_NTZ '2026-03-08 02:30:00.000001'")
    before_gap_ts = F.expr("TIMESTAMP_NTZ '2026-03-08 01:30:00.5'")
    df = spark.range(1).select(
        dates.date_of(dst_gap_ts),
        dates.seconds_between(before_gap_ts, dst_gap_ts),
        dates.time_bucket(dst_gap_ts, 3600) - dates.time_bucket(before_gap_ts, 3600),
        dates.to_week_start(dst_gap_ts),
    )
    assert df.first() == (date(2026, 3, 8), 3599, 1, date(2026, 3, 2))
