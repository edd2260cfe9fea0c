"""A/B experiments: arm assignment and significance testing."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import to_week_start
from tradelens.functions.money import safe_divide
from tradelens.functions.stats import seeded_hash, two_sided_p_value
from tradelens.operators.retention import with_retained_flag

CONTROL, TREATMENT = 0, 1


def assign_arms(users: DataFrame, seed: int = 7) -> DataFrame:
    """Assign each user to either arm with equal probability. The assignment depends only on the seed and user id."""
    return users.select(
        "user_id",
        F.when(seeded_hash("user_id", seed) < 0, CONTROL)
        .otherwise(TREATMENT)
        .alias("arm"),
    )


def deduplicate_exposures(exposures: DataFrame) -> DataFrame:
    """Return one row per experiment and user, with their arm. Users exposed to both arms are excluded as contaminated."""
    valid = exposures.dropna(subset=["experiment", "user_id"]).where(
        F.col("arm").isin(CONTROL, TREATMENT)
    )
    user_arms = valid.groupBy("experiment", "user_id").agg(
        F.min("arm").alias("arm"), F.max("arm").alias("other_arm")
    )
    return user_arms.where("arm = other_arm").drop("other_arm")


def retention_outcomes(
    exposures: DataFrame, users: DataFrame, activity: DataFrame, day: int = 7
) -> DataFrame:
    """Return known participants with `reg_time` and `success`: 1 if they traded exactly `day` days after registering."""
    participants = deduplicate_exposures(exposures).join(
        users.select("user_id", "reg_time"), "user_id"
    )
    return with_retained_flag(participants, users, activity, day).withColumnRenamed(
        f"d{day}", "success"
    )


def arm_rates(outcomes: DataFrame, by: Sequence[str] = ("experiment",)) -> DataFrame:
    """Compute users, successes and success rate per arm from rows with `arm` and a 0/1 `success`."""
    arm_counts = outcomes.groupBy(*by, "arm").agg(
        F.count("*").alias("users"), F.sum("success").alias("successes")
    )
    return arm_counts.withColumn("rate", safe_divide("successes", "users"))


def arm_rates_by_week(outcomes: DataFrame) -> DataFrame:
    """Compute weekly and cumulative `arm_rates` by registration cohort, to reveal a fading novelty effect."""
    weekly_rates = arm_rates(
        outcomes.withColumn("cohort_week", to_week_start("reg_time")),
        by=["experiment", "cohort_week"],
    )
    cumulative_window = Window.partitionBy("experiment", "arm").orderBy("cohort_week")
    cumulative_users = F.sum("users").over(cumulative_window)
    return weekly_rates.select(
        "experiment",
        "arm",
        "cohort_week",
        "users",
        "successes",
        "rate",
        cumulative_users.alias("cum_users"),
        safe_divide(F.sum("successes").over(cumulative_window), cumulative_users).alias(
            "cum_rate"
        ),
    )


def two_proportion_ztest(
    outcomes: DataFrame, by: Sequence[str] = ("experiment",), alpha: float = 0.05
) -> DataFrame:
    """Run a pooled two-sided z-test of treatment (b) against control (a), without continuity correction.

    `z`, `p_value` and `significant` are null if an arm is empty or all outcomes are identical.
    """
    is_control = F.col("arm") == CONTROL
    is_treatment = F.col("arm") == TREATMENT
    is_success = F.col("success") == 1
    counts = outcomes.groupBy(*by).agg(
        F.count_if(is_control).alias("n_a"),
        F.count_if(is_treatment).alias("n_b"),
        F.count_if(is_control & is_success).alias("successes_a"),
        F.count_if(is_treatment & is_success).alias("successes_b"),
    )
    rates = counts.withColumns(
        {
            "rate_a": safe_divide("successes_a", "n_a"),
            "rate_b": safe_divide("successes_b", "n_b"),
        }
    )
    lift = F.col("rate_b") - F.col("rate_a")
    pooled_rate = safe_divide(
        F.col("successes_a") + F.col("successes_b"), F.col("n_a") + F.col("n_b")
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), "n_a") + safe_divide(F.lit(1), "n_b"))
    )
    results = rates.withColumns(
        {"lift_pp": lift * 100, "z": safe_divide(lift, F.sqrt(variance))}
    )
    return results.withColumn("p_value", two_sided_p_value("z")).withColumns(
        {"p_value": F.round("p_value", 4), "significant": F.col("p_value") < alpha}
    )


def get_planned_treatment_shares(plans: DataFrame) -> DataFrame:
    """Return each experiment's `planned` treatment share, from its latest plan with a share between 0 and 1."""
    valid_plans = plans.where(F.col("treatment_share").between(0, 1))
    return valid_plans.groupBy("experiment").agg(
        F.max_by("treatment_share", "plan_id").cast("double").alias("planned")
    )


def experiment_readout(
    results: DataFrame,
    plans: DataFrame | None = None,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Report effect size, required sample size and sample ratio mismatch (SRM) for `two_proportion_ztest` results.

    Returns the lift's confidence interval, the `users_per_arm` needed to detect the observed lift with the given
    `power`, and `split_p_value`, which is small if the treatment share deviates from the plan.
    An experiment without a valid row in `plans` defaults to a 50/50 split.
    """
    planned_share = F.lit(0.5)
    if plans is not None:
        results = results.join(
            get_planned_treatment_shares(plans), "experiment", "left"
        )
        planned_share = F.coalesce("planned", planned_share)
    z_alpha = NormalDist().inv_cdf(1 - alpha / 2)
    z_power = NormalDist().inv_cdf(power)
    variance_a = F.expr("rate_a * (1 - rate_a)")
    variance_b = F.expr("rate_b * (1 - rate_b)")
    lift_pp = F.col("lift_pp")
    total_users = F.expr("n_a + n_b")
    margin_pp = (
        100
        * z_alpha
        * F.sqrt(safe_divide(variance_a, "n_a") + safe_divide(variance_b, "n_b"))
    )
    srm_z = safe_divide(
        F.col("n_b") - total_users * planned_share,
        F.sqrt(total_users * planned_share * (1 - planned_share)),
    )
    return results.select(
        "experiment",
        "n_a",
        "n_b",
        "lift_pp",
        (lift_pp - margin_pp).alias("lift_low_pp"),
        (lift_pp + margin_pp).alias("lift_high_pp"),
        F.ceil(
            safe_divide(
                (variance_a + variance_b) * (z_alpha + z_power) ** 2,
                (lift_pp / 100) ** 2,
            )
        ).alias("users_per_arm"),
        planned_share.alias("planned_share"),
        F.round(two_sided_p_value(srm_z), 4).alias("split_p_value"),
    )
