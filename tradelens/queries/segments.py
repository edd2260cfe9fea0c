"""Customer value and segmentation queries. All of them read raw, uncleaned trades."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import QUARTER_START, REPORTING_DATE
from tradelens.ml import clusters
from tradelens.operators import estimates, rfm
from tradelens.operators.activity import trades_to_activity, trader_totals
from tradelens.queries.sql_parts import AS_OF, exact_percent, segmented_traders
from tradelens.sources.parquet import Folder


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's RFM metrics: days since the last trade, trade count and total fees."""
    return rfm.rfm_metrics(
        trader_totals(Folder(spark, data_dir).trades), REPORTING_DATE
    )


RFM_METRICS_SQL = (
    f"SELECT user_id, recency, frequency, monetary FROM {segmented_traders()}"
)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's exact quintile scores for recency, frequency and fees."""
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


RFM_SCORES_SQL = f"SELECT * EXCLUDE (segment) FROM {segmented_traders()}"


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's RFM scores using approximate quintile boundaries. Tied values get the same score."""
    return estimates.approx_rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's RFM scores and marketing segment."""
    return rfm.rfm_segments(
        trader_totals(Folder(spark, data_dir).trades), REPORTING_DATE
    )


RFM_SEGMENTS_SQL = f"SELECT * FROM {segmented_traders()}"


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader count and share of total fees for each segment."""
    return rfm.rfm_segment_summary(rfm_segments(spark, data_dir))


RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS users, round(sum(monetary), 2) AS fee_contrib,
       {exact_percent("sum(monetary)", "SELECT sum(fee) FROM fact_trade")} AS fee_pct
FROM {segmented_traders()} GROUP BY segment"""


def rfm_segment_summary_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trader counts and fees for four segments, merging `new_potential` into `regular_active`."""
    return rfm.rfm_segment_summary_coarse(rfm_scores(spark, data_dir))


RFM_SEGMENT_SUMMARY_COARSE_SQL = f"""
SELECT replace(segment, 'new_potential', 'regular_active') AS segment, count(*) AS users, round(sum(monetary), 2) AS fee
FROM {segmented_traders()} GROUP BY 1"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trader transitions between segments over the last quarter."""
    return rfm.rfm_segment_migration(
        trades_to_activity(Folder(spark, data_dir).trades),
        QUARTER_START,
        REPORTING_DATE,
    )


_SEGMENTED_AT_QUARTER_START = segmented_traders(
    f"(FROM fact_trade WHERE ts::DATE <= DATE '{QUARTER_START}')"
)
RFM_SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(earlier.segment, 'none') AS from_segment, later.segment AS to_segment, count(*) AS users,
       sum(later.monetary - coalesce(earlier.monetary, 0)) AS period_fee
FROM {segmented_traders(f"(FROM fact_trade WHERE ts::DATE <= {AS_OF})")} later
LEFT JOIN {_SEGMENTED_AT_QUARTER_START} earlier USING (user_id)
GROUP BY ALL"""


def whale_retail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare whales with the other segments by trade size, distinct assets, activity and logins."""
    source = Folder(spark, data_dir)
    return rfm.segment_profiles(source.trades, source.logins, REPORTING_DATE)


WHALE_RETAIL_PROFILE_SQL = f"""
WITH trades AS (SELECT t.*, segment FROM fact_trade t JOIN {segmented_traders()} USING (user_id)),
traders AS (
    SELECT segment, count(DISTINCT base_asset_id) AS assets, count(DISTINCT ts::DATE) AS active_days,
           (SELECT count(*) FROM fact_login l WHERE l.user_id = trades.user_id) AS logins
    FROM trades GROUP BY segment, user_id)
SELECT segment, users, trades, median_amount, buy_pct, avg_assets, avg_active_days, avg_logins
FROM (SELECT segment, count(*) AS trades, quantile_disc(amount, 0.5) AS median_amount,
             100 * avg((upper(side) = 'BUY')::INT) AS buy_pct FROM trades GROUP BY ALL)
JOIN (SELECT segment, count(*) AS users, avg(assets) AS avg_assets, avg(active_days) AS avg_active_days,
             avg(logins) AS avg_logins FROM traders GROUP BY ALL) USING (segment)"""


def fee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all traders by fees and flag the top traders who account for 80% of revenue."""
    return rfm.fee_concentration(trader_totals(Folder(spark, data_dir).trades))


FEE_CONCENTRATION_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER by_fee AS fee_rank, sum(fee) OVER by_fee AS cum_fee, sum(fee) OVER () AS all_fees
    FROM (SELECT user_id, sum(fee) AS fee FROM fact_trade GROUP BY ALL)
    WINDOW by_fee AS (ORDER BY fee DESC, user_id))
SELECT user_id, fee, fee_rank, cum_fee, CASE WHEN all_fees > 0 THEN 100 * cum_fee / all_fees END AS cum_pct,
       all_fees > 0 AND fee_rank <= (SELECT min(fee_rank) FROM ranked WHERE 5 * cum_fee >= 4 * all_fees) AS in_core
FROM ranked"""


def trader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders into five behavioural groups using recency, frequency and fees as features."""
    return clusters.cluster_traders(rfm_metrics(spark, data_dir))
