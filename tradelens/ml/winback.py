"""Prioritise high-fee users who have probably churned for win-back campaigns."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.stats import signed_log
from tradelens.ml.features import LABEL, numeric_inputs
from tradelens.ml.inputs import model_inputs
from tradelens.ml.models import fit_logistic, prediction
from tradelens.operators.quantiles import quantile_rank, with_rank_buckets
from tradelens.operators.ranking import with_rank


def winback_list(labelled: DataFrame, top_fraction: float = 0.2) -> DataFrame:
    """Return the `top_fraction` of traders by fees, with their churn `probability` and a `contact` flag.

    `priority` ranks contacts by expected fee loss (probability times fee). Counts and amounts are log-transformed
    because these users are in the long tail, where their raw values would dominate a linear model.
    """
    fee_ordering = {"fee_band": F.when(F.col("trades") > 0, -F.col("fee"))}
    users = with_rank_buckets(
        labelled,
        fee_ordering,
        "user_id",
        lambda row_count: [quantile_rank(row_count, top_fraction)],
    )
    inputs = replace(
        model_inputs(users),
        numeric={name: signed_log(value) for name, value in numeric_inputs().items()},
    )
    scored = fit_logistic(users, inputs).score(users.where("fee_band = 1"))

    # A model cannot be fitted on a single class, so fall back to the label, which is then the same for all users.
    candidates = scored.select(
        "user_id", "fee", F.coalesce("probability", LABEL).alias("probability")
    )
    candidates = candidates.withColumn("contact", prediction("probability") == 1)
    expected_loss = F.col("probability") * F.col("fee")
    contacts = with_rank(
        candidates.where("contact"), [expected_loss.desc(), "user_id"], "priority"
    )
    return contacts.unionByName(
        candidates.where("NOT contact"), allowMissingColumns=True
    )
