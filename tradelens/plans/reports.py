"""Report jobs that read raw trades, write each report as Parquet and return the published tables.

Trades are aggregated to user-day grain once per job. All reports that do not need asset data reuse that summary.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.money import zero_if_null
from tradelens.operators import (
    activity,
    experiments,
    funnel,
    orders,
    retention,
    revenue,
    rfm,
    risk,
)
from tradelens.operators.joins import union_all
from tradelens.plans.publishing import Report, combine_findings, publish_reports
from tradelens.sources.base import Source
from tradelens.sources.scratch import materialize, materialize_small

FINDINGS = "findings"

# The count column summed as each standard report's control total, for reconciliation across reports.
CONTROL_COLUMNS = {
    "platform_overview": "total_trades",
    "daily_active_traders": "dau",
    "monthly_active_traders": "mau",
    "funnel_summary": "repeat_traded",
    "cohort_retention": "d7",
    "rfm_segments": "frequency",
    "rfm_segment_summary": "users",
    "revenue_by_asset": "trades",
    "revenue_by_vip": "trades",
    "channel_roi": "traders",
    "order_status_mix": "cnt",
    "gmv_outliers": "trades",
}

_STANDARD_IN_GROWTH_REPORT = (
    "platform_overview",
    "daily_active_traders",
    "funnel_summary",
    "rfm_segment_summary",
    "revenue_by_asset",
    "revenue_by_vip",
    "channel_roi",
)


class _SharedSummaries:
    """Materialized aggregates shared by the standard reports."""

    def __init__(self, source: Source, as_of: date):
        self.source = source
        self.days = materialize(
            activity.aggregate_user_days(activity.trades_to_activity(source.trades))
        )
        self.totals = materialize(activity.user_totals(self.days).drop("active_days"))
        self.segments = rfm.rfm_segments(self.totals, as_of)

    def standard_reports(self) -> dict[str, Report]:
        source = self.source
        users = self.source.users
        user_days = self.days
        totals = self.totals
        return {
            "platform_overview": Report(
                lambda: activity.platform_overview(users, user_days), show=True
            ),
            "daily_active_traders": Report(
                lambda: activity.daily_active_traders(user_days), ["d"]
            ),
            "monthly_active_traders": Report(
                lambda: activity.monthly_active_traders(user_days), ["ym"], show=True
            ),
            "funnel_summary": Report(
                lambda: funnel.funnel_summary(
                    funnel.funnel_flags(users, source.cash, totals)
                ),
                show=True,
            ),
            "cohort_retention": Report(
                lambda: retention.cohort_retention(users, user_days), ["cohort_day"]
            ),
            "rfm_segments": Report(
                lambda: self.segments, [F.desc("monetary"), "user_id"]
            ),
            "rfm_segment_summary": Report(
                lambda: rfm.rfm_segment_summary(self.segments),
                [F.desc("fee_contrib"), "segment"],
                show=True,
            ),
            "revenue_by_asset": Report(
                lambda: revenue.revenue_by_asset(
                    revenue.asset_totals(source.trades, source.assets)
                ),
                [F.desc("fee"), "symbol"],
                show=True,
            ),
            "revenue_by_vip": Report(
                lambda: revenue.revenue_by_vip(users, totals), ["vip_level"], show=True
            ),
            "channel_roi": Report(
                lambda: revenue.channel_roi(users, totals),
                [F.desc("fee_per_user"), "reg_channel"],
                show=True,
            ),
            "order_status_mix": Report(
                lambda: orders.order_status_mix(source.orders),
                [F.desc("cnt"), "status"],
                show=True,
            ),
            "gmv_outliers": Report(
                lambda: risk.gmv_outliers(totals),
                [F.desc("z_score"), "user_id"],
                show=True,
            ),
        }


def _retention_reports(
    source: Source, days: DataFrame, experiment: str
) -> dict[str, Report]:
    def build_ab_test() -> DataFrame:
        exposures = source.exposures.where(F.col("experiment") == experiment)
        result = experiments.two_proportion_ztest(
            experiments.retention_outcomes(exposures, source.users, days), by=()
        )
        return result.select(F.lit(experiment).alias("experiment"), "*")

    return {
        "retention_curve": Report(
            lambda: retention.retention_curve(source.users, days), ["day_n"]
        ),
        "ab_test": Report(build_ab_test),
    }


def run_business_suite(
    source: Source, target: str, as_of: date
) -> dict[str, DataFrame]:
    """Publish the twelve standard business reports."""
    return publish_reports(
        source.spark, _SharedSummaries(source, as_of).standard_reports(), target
    )


def suite_controls(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each report published by `run_business_suite`."""
    return union_all(
        published[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            zero_if_null(F.sum(column)).alias("control"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def run_analyst_digest(
    source: Source, target: str, experiment: str, user_days: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Publish the activity trend, fees by asset, retention curve, A/B test results and a `findings` summary.

    Pass `user_days` to reuse precomputed distinct `user_id, trade_date` pairs for the source's trades.
    """
    spark = source.spark
    if user_days is None:
        user_days = materialize(
            activity.trades_to_activity(source.trades)
            .select("user_id", "trade_date")
            .distinct()
        )
    asset_totals = materialize_small(
        revenue.asset_totals(source.trades, source.assets).drop("gmv")
    )
    reports = {
        "daily_active_traders": Report(
            lambda: activity.daily_active_traders(user_days), ["d"]
        ),
        "fee_by_symbol": Report(
            lambda: revenue.fee_by_symbol(asset_totals), [F.desc("fee"), "symbol"]
        ),
        **_retention_reports(source, user_days, experiment),
    }
    published = publish_reports(spark, reports, target)
    findings = combine_findings(
        spark,
        activity.dau_summary(published["daily_active_traders"]),
        revenue.top_fee_asset(asset_totals),
        retention.retention_rate(source.users, published["retention_curve"]),
        published["ab_test"].select("lift_pp", "p_value"),
    )
    return published | publish_reports(
        spark, {FINDINGS: Report(lambda: findings, show=True)}, target
    )


def run_growth_report(
    source: Source, target: str, as_of: date, experiment: str
) -> dict[str, DataFrame]:
    """Publish the growth tables and `findings`: weakest funnel step, retention, whale share, best channel and lift."""
    spark = source.spark
    summaries = _SharedSummaries(source, as_of)
    standard_reports = summaries.standard_reports()
    reports = {name: standard_reports[name] for name in _STANDARD_IN_GROWTH_REPORT}
    published = publish_reports(
        spark, reports | _retention_reports(source, summaries.days, experiment), target
    )
    findings = combine_findings(
        spark,
        funnel.weakest_step(published["funnel_summary"]),
        retention.retention_rate(source.users, published["retention_curve"]),
        rfm.whale_share(summaries.segments),
        revenue.best_channel(source.users, summaries.totals),
        published["ab_test"].select("lift_pp"),
    )
    derived_reports = {
        "funnel_steps": Report(
            lambda: funnel.funnel_steps(published["funnel_summary"]),
            ["step_no"],
            show=True,
        ),
        FINDINGS: Report(lambda: findings, show=True),
    }
    return published | publish_reports(spark, derived_reports, target)


def run_rfm_revenue(source: Source, target: str, as_of: date) -> dict[str, DataFrame]:
    """Publish the per-user RFM score mart, and publish and print fees by asset and by the four coarse segments."""
    scores = rfm.rfm_scores(
        rfm.rfm_metrics(activity.trader_totals(source.trades), as_of)
    )
    asset_totals = revenue.asset_totals(source.trades, source.assets)
    reports = {
        "rfm_scores": Report(lambda: scores),
        "fee_by_symbol": Report(
            lambda: revenue.fee_by_symbol(asset_totals),
            [F.desc("fee"), "symbol"],
            show=True,
        ),
        "rfm_segment": Report(
            lambda: rfm.rfm_segment_summary_coarse(scores),
            [F.desc("fee"), "segment"],
            show=True,
        ),
    }
    return publish_reports(source.spark, reports, target)
