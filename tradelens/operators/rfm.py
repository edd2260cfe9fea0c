"""Customer segmentation by recency, frequency and monetary value (RFM). Monetary value is fees paid, not turnover."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.dates import date_of, days_until
from tradelens.functions.money import (
    exact_subtract,
    zero_if_null,
    percent,
    round_half_up,
    rounded_percent,
    total,
    sum_if,
)
from tradelens.operators.joins import lookup_join
from tradelens.operators.quantiles import exact_quantiles, with_ntiles
from tradelens.operators.ranking import with_running_totals
from tradelens.sources.scratch import materialize

SCORES = ("r_score", "f_score", "m_score")
NUM_SCORE_BUCKETS = 5


@dataclass(frozen=True)
class Segment:
    """A segment label and its SQL predicate, with `{r}`, `{f}` and `{m}` as placeholders for the score columns."""

    label: str
    condition: str


# Marketing segments in priority order. The first match is assigned.
CORE_WHALE = Segment("core_whale", "{r} >= 4 AND {f} >= 4 AND {m} >= 4")
NEW_POTENTIAL = Segment("new_potential", "{r} >= 4 AND {f} <= 2")
HIGH_VALUE_AT_RISK = Segment("high_value_at_risk", "{r} <= 2 AND {m} >= 4")
LAPSED = Segment("lapsed", "{r} <= 2")
REGULAR_ACTIVE = Segment("regular_active", "true")

SEGMENTS = (CORE_WHALE, NEW_POTENTIAL, HIGH_VALUE_AT_RISK, LAPSED, REGULAR_ACTIVE)
COARSE_SEGMENTS = (CORE_WHALE, HIGH_VALUE_AT_RISK, LAPSED, REGULAR_ACTIVE)


def rfm_metrics(totals: DataFrame, as_of: date, keep: Sequence[str] = ()) -> DataFrame:
    """Return days since last trade, trade count and fees per trader. `as_of` is not a filter; recency can be negative."""
    return totals.select(
        "user_id",
        days_until(as_of, "last_trade_date").alias("recency"),
        F.col("trades").alias("frequency"),
        F.col("fee").alias("monetary"),
        *keep,
    )


def score_measures() -> dict[str, Column]:
    """Map each score column to its measure, negating recency so that higher is always better."""
    return dict(zip(SCORES, (-F.col("recency"), F.col("frequency"), F.col("monetary"))))


def rfm_scores(metrics: DataFrame, num_buckets: int = NUM_SCORE_BUCKETS) -> DataFrame:
    """Add the three RFM scores as ntile buckets starting at 1 (worst), breaking ties by ascending `user_id`."""
    return with_ntiles(metrics, score_measures(), "user_id", num_buckets)


def assign_segment(
    segments: Sequence[Segment] = SEGMENTS, scores: Sequence[str] = SCORES
) -> Column:
    """Return the label of the first segment that the three score columns match."""
    score_cols = dict(zip("rfm", scores))
    return F.coalesce(
        *[
            F.when(F.expr(segment.condition.format(**score_cols)), segment.label)
            for segment in segments
        ]
    )


def rfm_segments(
    totals: DataFrame, as_of: date, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Return the RFM metrics, scores and `segment` for each trader."""
    return rfm_scores(rfm_metrics(totals, as_of)).withColumn(
        "segment", assign_segment(segments)
    )


def _segment_totals(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("segment").agg(
        F.count("*").alias("users"), total("monetary").alias("fee")
    )


def rfm_segment_summary(segmented: DataFrame) -> DataFrame:
    """Return the user count, fees and percentage of total fees for each segment."""
    segments = _segment_totals(segmented).withColumn(
        "all_fees", F.sum("fee").over(Window.partitionBy())
    )
    return segments.select(
        "segment",
        "users",
        round_half_up("fee", 2).alias("fee_contrib"),
        rounded_percent("fee", "all_fees").alias("fee_pct"),
    )


def rfm_segment_summary_coarse(scores: DataFrame) -> DataFrame:
    """Return user count and fees for the four coarse segments, which merge `new_potential` into `regular_active`."""
    segmented = scores.withColumn("segment", assign_segment(COARSE_SEGMENTS))
    return _segment_totals(segmented).withColumn("fee", round_half_up("fee", 2))


def whale_share(segmented: DataFrame) -> DataFrame:
    """Return one row with the `core_whale` segment's percentage of traders and of total fees."""
    is_whale = F.col("segment") == CORE_WHALE.label
    return segmented.agg(
        percent(F.count_if(is_whale), F.count("*")).alias("whale_user_pct"),
        percent(sum_if(is_whale, "monetary"), total("monetary")).alias("whale_fee_pct"),
    )


def rfm_segment_migration(
    activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return trader count and period fees per segment transition between two dates. New traders start in `none`."""
    trade_date = F.col("trade_date")
    on_or_before_start = trade_date <= start_date
    measures = {
        "r_then": -days_until(
            start_date, F.max(F.when(on_or_before_start, trade_date))
        ),
        "f_then": F.sum(F.when(on_or_before_start, F.col("trade_cnt"))),
        "m_then": F.sum(F.when(on_or_before_start, F.col("fee"))),
        "r_now": -days_until(end_date, F.max(trade_date)),
        "f_now": F.sum("trade_cnt"),
        "m_now": F.sum("fee"),
    }
    traders = (
        activity.where(trade_date <= end_date)
        .groupBy("user_id")
        .agg(*[m.alias(name) for name, m in measures.items()])
    )
    traders = traders.withColumn(
        "period_fee", exact_subtract("m_now", zero_if_null("m_then"))
    )
    scored = with_ntiles(
        traders, {name: F.col(name) for name in measures}, "user_id", NUM_SCORE_BUCKETS
    )
    from_segment = F.when(F.col("r_then").isNull(), "none").otherwise(
        assign_segment(scores=("r_then", "f_then", "m_then"))
    )
    to_segment = assign_segment(scores=("r_now", "f_now", "m_now"))
    return scored.groupBy(
        from_segment.alias("from_segment"), to_segment.alias("to_segment")
    ).agg(F.count("*").alias("users"), total("period_fee").alias("period_fee"))


def segment_profiles(trades: DataFrame, logins: DataFrame, as_of: date) -> DataFrame:
    """Return each segment's median trade amount, buy percentage, and average assets, trading days and logins."""
    # Both sets are bounded (by calendar days and listed assets) and, unlike distinct counts, need no second pass.
    totals = trades.groupBy("user_id").agg(
        F.max(date_of("ts")).alias("last_trade_date"),
        F.count("*").alias("trades"),
        total("fee").alias("fee"),
        F.size(F.collect_set(date_of("ts"))).alias("active_days"),
        F.size(F.collect_set("base_asset_id")).alias("assets"),
        F.count_if(has_code("side", "BUY")).alias("buys"),
    )
    metrics = rfm_metrics(totals, as_of, keep=["active_days", "assets", "buys"])
    traders = rfm_scores(metrics).withColumn("segment", assign_segment())

    login_counts = logins.groupBy("user_id").agg(F.count("*").alias("logins"))
    profiles = (
        traders.join(login_counts, "user_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("users"),
            F.sum("frequency").alias("trades"),
            percent(F.sum("buys"), F.sum("frequency")).alias("buy_pct"),
            F.avg("assets").alias("avg_assets"),
            F.avg("active_days").alias("avg_active_days"),
            F.avg(zero_if_null("logins")).alias("avg_logins"),
        )
    )

    segments = traders.select("user_id", "segment", "frequency")
    segmented_trades = lookup_join(
        trades.select("user_id", "amount"), segments, "user_id", fact_count="frequency"
    )
    amounts = materialize(segmented_trades.select("segment", "amount"))
    medians = exact_quantiles(amounts, "amount", {"median_amount": 0.5}, by=["segment"])
    return profiles.join(medians, "segment").select(
        "segment",
        "users",
        "trades",
        "median_amount",
        "buy_pct",
        "avg_assets",
        "avg_active_days",
        "avg_logins",
    )


def fee_concentration(totals: DataFrame, core_percent: int = 80) -> DataFrame:
    """Rank traders by fees with a running total. `in_core` flags the smallest set that pays `core_percent` of fees."""
    ranked = with_running_totals(
        totals.select("user_id", "fee"),
        [F.desc("fee"), "user_id"],
        {"fee_rank": F.lit(1), "cum_fee": F.col("fee")},
    )
    # Leave four digits of precision headroom so that both sides can be multiplied without losing scale.
    all_fees = F.col("cum_fee_total").cast("decimal(34,8)")
    preceding_fees = exact_subtract("cum_fee", "fee").cast("decimal(34,8)")
    return ranked.select(
        "user_id",
        "fee",
        "fee_rank",
        "cum_fee",
        F.when(all_fees > 0, percent("cum_fee", all_fees)).alias("cum_pct"),
        ((all_fees > 0) & (preceding_fees * 100 < all_fees * core_percent)).alias(
            "in_core"
        ),
    )
