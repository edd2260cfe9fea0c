"""Queries that run a reporting job end to end and return a summary read from its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.defaults import REPORTING_DATE, WELCOME_OFFER
from tradelens.operators.joins import union_all
from tradelens.plans import reports, warehouse
from tradelens.plans.nightly import NightlyRun
from tradelens.queries import (
    ab_tests,
    engagement,
    income,
    segments,
    surveillance,
    trading,
)
from tradelens.queries.sql_parts import (
    LOADED_TRADES,
    TRADE_REJECTION,
    USER_FLAGS,
    clean_trades,
    revenue_daily,
    segmented_traders,
)
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import scratch_path, unique_name

_D7_RATE = f"(SELECT 100 * avg(d7) FROM {USER_FLAGS})"
_WELCOME_OFFER_TEST = (
    f"(FROM ({ab_tests.TWO_PROPORTION_ZTEST_SQL}) WHERE experiment = '{WELCOME_OFFER}')"
)


def business_analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve standard business reports and return the row count and control total of each."""
    source = Folder(spark, data_dir, verify=True)
    return reports.suite_controls(
        reports.run_business_suite(source, scratch_path(spark, "suite"), REPORTING_DATE)
    )


BUSINESS_ANALYSIS_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, coalesce(sum({control_column}), 0)::BIGINT AS control FROM ({query})"
    for report, control_column, query in (
        ("platform_overview", "total_trades", engagement.PLATFORM_OVERVIEW_SQL),
        ("daily_active_traders", "dau", engagement.DAILY_ACTIVE_TRADERS_SQL),
        ("monthly_active_traders", "mau", engagement.MONTHLY_ACTIVE_TRADERS_SQL),
        ("funnel_summary", "repeat_traded", engagement.FUNNEL_SUMMARY_SQL),
        ("cohort_retention", "d7", engagement.COHORT_RETENTION_SQL),
        ("rfm_segments", "frequency", segments.RFM_SEGMENTS_SQL),
        ("rfm_segment_summary", "users", segments.RFM_SEGMENT_SUMMARY_SQL),
        ("revenue_by_asset", "trades", income.REVENUE_BY_ASSET_SQL),
        ("revenue_by_vip", "trades", income.REVENUE_BY_VIP_SQL),
        ("channel_roi", "traders", income.CHANNEL_ROI_SQL),
        ("order_status_mix", "cnt", trading.ORDER_STATUS_MIX_SQL),
        ("gmv_outliers", "trades", surveillance.GMV_OUTLIERS_SQL),
    )
)


def analyst_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily analyst KPIs: activity, top asset by fees, retention and welcome offer lift."""
    source = Folder(spark, data_dir, verify=True)
    return reports.run_analyst_digest(
        source, scratch_path(spark, "digest"), WELCOME_OFFER
    )[reports.FINDINGS]


ANALYST_DIGEST_SQL = f"""
SELECT dau_mean, dau_peak, top_symbol, top_fee, top_fee_pct, {_D7_RATE} AS d7_rate, lift_pp, p_value
FROM ({engagement.DAU_SUMMARY_SQL})
LEFT JOIN ({income.TOP_FEE_ASSET_SQL}) ON true
LEFT JOIN {_WELCOME_OFFER_TEST} ON true"""


def growth_report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth report findings: weakest funnel step, retention, whale share, best channel and A/B test lift."""
    source = Folder(spark, data_dir, verify=True)
    output_dir = scratch_path(spark, "growth")
    return reports.run_growth_report(source, output_dir, REPORTING_DATE, WELCOME_OFFER)[
        reports.FINDINGS
    ]


GROWTH_REPORT_FINDINGS_SQL = f"""
SELECT weakest_step, weakest_step_pct, {_D7_RATE} AS d7_rate, whale_user_pct, whale_fee_pct,
       best_channel, best_fee_per_user, lift_pp
FROM (SELECT 100 * avg((segment = 'core_whale')::INT) AS whale_user_pct,
             100 * sum(if(segment = 'core_whale', monetary, 0)) / nullif(sum(monetary), 0) AS whale_fee_pct
      FROM {segmented_traders()})
LEFT JOIN (SELECT step AS weakest_step, 100 * users / nullif(lag(users) OVER (ORDER BY step_no), 0) AS weakest_step_pct
           FROM ({engagement.FUNNEL_STEPS_SQL})
           QUALIFY weakest_step_pct IS NOT NULL ORDER BY weakest_step_pct, step_no LIMIT 1) ON true
LEFT JOIN (SELECT lower(reg_channel) AS best_channel,
                  coalesce(sum(fee), 0) / count(DISTINCT user_id) AS best_fee_per_user
           FROM dim_user LEFT JOIN fact_trade USING (user_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true
LEFT JOIN {_WELCOME_OFFER_TEST} ON true"""


def rfm_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-user RFM score mart and report fees by asset and by coarse segment."""
    outputs = reports.run_rfm_revenue(
        Folder(spark, data_dir, verify=True), scratch_path(spark, "rfm"), REPORTING_DATE
    )
    return union_all(
        outputs[name].toDF("label", "n", "fee").select(F.lit(name).alias("report"), "*")
        for name in ("fee_by_symbol", "rfm_segment")
    )


RFM_REVENUE_JOB_SQL = f"""
SELECT 'fee_by_symbol' AS report, symbol AS label, trades AS n, fee FROM ({income.FEE_BY_SYMBOL_SQL})
UNION ALL
SELECT 'rfm_segment', * FROM ({segments.RFM_SEGMENT_SUMMARY_COARSE_SQL})"""


def _nightly_run(
    spark: SparkSession, data_dir: str, output_dir: str, database: str
) -> NightlyRun:
    return NightlyRun(
        Folder(spark, data_dir, verify=True),
        output_dir,
        REPORTING_DATE,
        WELCOME_OFFER,
        database,
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline from trade ingestion to the churn models and return each output's row count."""
    pipeline = _nightly_run(
        spark, data_dir, scratch_path(spark, "nightly"), unique_name("trial")
    )
    pipeline.run()
    return pipeline.output_counts()


DAILY_REFRESH_SQL = f"""
WITH trades AS {LOADED_TRADES}, detail AS {clean_trades("trades")}
SELECT * FROM (VALUES
    ('load', 'fact_trade', (SELECT count(*) FROM trades)),
    ('load', 'trade_quarantine', (SELECT count({TRADE_REJECTION}) FROM trade_feed)),
    ('build', 'dwd_trade_detail', (SELECT count(*) FROM detail)),
    ('build', 'dws_user_daily', (SELECT count(DISTINCT (user_id, trade_date)) FROM detail)),
    ('build', 'ads_revenue_daily', (SELECT count(DISTINCT trade_date) FROM detail)),
    ('build', 'ads_user_rfm', (SELECT count(DISTINCT user_id) FROM detail)),
    ('test', 'quality_report', 9),
    ('analysis', 'daily_active_traders', (SELECT count(DISTINCT ts::DATE) FROM trades)),
    ('analysis', 'fee_by_symbol', (SELECT count(*) FROM dim_asset SEMI JOIN trades ON asset_id = base_asset_id)),
    ('analysis', 'retention_curve', (
        SELECT count(DISTINCT ts::DATE - reg_time::DATE) FROM trades JOIN dim_user USING (user_id)
        WHERE ts::DATE - reg_time::DATE BETWEEN 0 AND 14)),
    ('analysis', 'ab_test', 1),
    ('churn', 'churn_scores', (SELECT count(*) FROM dim_user))) outputs (stage, output, row_count)"""


def daily_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop the nightly pipeline after the detail layer, resume it and return the revenue mart."""
    output_dir = scratch_path(spark, "nightly")
    database = unique_name("trial")
    _nightly_run(spark, data_dir, output_dir, database).run(stop_after="detail")
    resumed_pipeline = _nightly_run(spark, data_dir, output_dir, database)
    resumed_pipeline.run(stop_after="test")
    return resumed_pipeline.warehouse.read(warehouse.REVENUE_MART)


DAILY_REFRESH_RESUME_SQL = revenue_daily(LOADED_TRADES)
