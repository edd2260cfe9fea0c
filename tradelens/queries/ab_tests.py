"""A/B test queries. The outcome metric is day-7 retention: trading exactly seven days after registration."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import experiments
from tradelens.operators.activity import trades_to_activity
from tradelens.queries.sql_parts import USER_FLAGS
from tradelens.sources.parquet import Folder


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to control or treatment using reproducible randomisation."""
    return experiments.assign_arms(Folder(spark, data_dir).users)


def _load_retention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    source = Folder(spark, data_dir)
    return experiments.retention_outcomes(
        source.exposures, source.users, trades_to_activity(source.trades)
    )


_OUTCOMES = f"""(
    SELECT experiment, user_id, reg_time, d7, min(arm) AS arm
    FROM experiment_exposure JOIN {USER_FLAGS} USING (user_id)
    WHERE experiment IS NOT NULL AND arm IN (0, 1) GROUP BY ALL HAVING count(DISTINCT arm) = 1)"""


def arm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size and day-7 retention of each experiment arm."""
    return experiments.arm_rates(_load_retention_outcomes(spark, data_dir))


ARM_RATES_SQL = f"""
SELECT experiment, arm, count(*) AS users, sum(d7)::BIGINT AS successes, avg(d7) AS rate
FROM {_OUTCOMES} GROUP BY ALL"""


def arm_rates_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's day-7 retention by registration week, to detect a fading novelty effect."""
    return experiments.arm_rates_by_week(_load_retention_outcomes(spark, data_dir))


ARM_RATES_BY_WEEK_SQL = f"""
SELECT *, (sum(users) OVER so_far)::BIGINT AS cum_users, sum(successes) OVER so_far / sum(users) OVER so_far AS cum_rate
FROM (SELECT experiment, arm, date_trunc('week', reg_time)::DATE AS cohort_week, count(*) AS users,
             sum(d7)::BIGINT AS successes, avg(d7) AS rate
      FROM {_OUTCOMES} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY experiment, arm ORDER BY cohort_week)"""


def two_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment for a difference in day-7 retention between treatment and control."""
    return experiments.two_proportion_ztest(_load_retention_outcomes(spark, data_dir))


# DuckDB has no normal CDF, so integrate the density from 0 to |z| using the midpoint rule.
TWO_PROPORTION_ZTEST_SQL = f"""
WITH arms AS (
    SELECT experiment, count(*) FILTER (arm = 0) AS n_a, count(*) FILTER (arm = 1) AS n_b,
           count(*) FILTER (arm = 0 AND d7 = 1) AS successes_a, count(*) FILTER (arm = 1 AND d7 = 1) AS successes_b,
           avg(d7) FILTER (arm = 0) AS rate_a, avg(d7) FILTER (arm = 1) AS rate_b, 100 * (rate_b - rate_a) AS lift_pp,
           (rate_b - rate_a) / nullif(sqrt(avg(d7) * (1 - avg(d7)) * count(*) / nullif(n_a * n_b, 0)), 0) AS z
    FROM {_OUTCOMES} GROUP BY experiment),
tails AS (
    SELECT experiment, 1 - 2 * abs(z) * avg(exp(-pow(z * (i + 0.5) / 100000, 2) / 2)) / sqrt(2 * pi()) AS tail
    FROM (SELECT experiment, z, unnest(range(100000)) AS i FROM arms) GROUP BY experiment, z)
SELECT arms.*, round(abs(tail), 4) AS p_value, tail < 0.05 AS significant FROM arms JOIN tails USING (experiment)"""


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's 95% confidence interval for lift, required sample size and adherence to its plan."""
    plans = Folder(spark, data_dir).experiment_plans
    return experiments.experiment_readout(two_proportion_ztest(spark, data_dir), plans)
