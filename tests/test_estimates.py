"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.comparing import run_sql
from tests.exchange import make_asset, trade
from tradelens.queries import engagement, segments, surveillance


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_traders_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM fact_trade) GROUP BY ALL"""
    exact = sorted(run_sql(sql, data_dir)[1])
    estimated = sorted(engagement.approx_active_traders(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(row.traders - expected[3]) <= max(2, 0.05 * expected[3])
        for row, expected in zip(estimated, exact)
    )


def test_approx_rfm_scores_are_within_one_percent_of_exact_quintiles(spark, data_dir):
    scored_rows = segments.approx_rfm_scores(spark, data_dir).collect()
    assert sorted(row[:4] for row in scored_rows) == sorted(
        run_sql(segments.RFM_METRICS_SQL, data_dir)[1]
    )
    for metric, sign, score in (
        ("recency", -1, "r_score"),
        ("frequency", 1, "f_score"),
        ("monetary", 1, "m_score"),
    ):
        pairs = sorted((sign * row[metric], row[score]) for row in scored_rows)
        values, scores = zip(*pairs)
        assert list(scores) == sorted(scores) and len(set(pairs)) == len(set(values))
        for value, quintile in set(pairs):
            min_rank = bisect_left(values, value) / len(values)
            max_rank = bisect_right(values, value) / len(values)
            assert (
                min_rank - 0.01 <= quintile / 5
                and (quintile - 1) / 5 <= max_rank + 0.01
            )


def test_trade_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    sql = """
        SELECT a.symbol, strftime(ts, '%Y-%m'), list(amount ORDER BY amount)
        FROM fact_trade JOIN dim_asset a ON asset_id = base_asset_id WHERE amount > 0 GROUP BY ALL"""
    groups = {
        (symbol, month): amounts for symbol, month, amounts in run_sql(sql, data_dir)[1]
    }
    estimated = surveillance.approx_trade_size_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.trades for row in estimated} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in estimated:
        amounts, tolerance = groups[row[:2]], 0.002 * row.trades + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in [
                x
                for rank, x in enumerate(amounts, 1)
                if abs(rank - quantile * row.trades) <= tolerance
            ]


def test_distinguishes_decimals_beyond_double_precision(spark, exchange):
    step = Decimal("1E-8")
    data_dir = exchange(
        dim_asset=[make_asset(1, "AAA")],
        fact_trade=[
            trade(i, i, amount=10**12 + i * step, fee=10**11 + i * step)
            for i in range(1, 101)
        ],
    ).location
    quantiles = surveillance.approx_trade_size_quantiles(spark, data_dir).first()
    assert quantiles[3:] == tuple(10**12 + i * step for i in (50, 90, 99))
    scores = segments.approx_rfm_scores(spark, data_dir).orderBy("user_id").collect()
    assert [row.m_score for row in scores] == [1 + i // 20 for i in range(100)]
