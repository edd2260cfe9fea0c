"""Serialise a logistic churn model to a table, so later runs can score users without other training artifacts."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.ml.models import ChurnModel, prediction
from tradelens.operators.joins import lookup_join

INTERCEPT = "intercept"
NUMBER = "number"
CHANNEL = "channel"

_TERMS_SCHEMA = pa.schema(
    {
        "kind": "string",
        "name": "string",
        "mean": "double",
        "deviation": "double",
        "weight": "double",
    }
)


def model_table(model: ChurnModel, trained_on: date) -> DataFrame:
    """Return one row per model term: `kind`, `name`, `mean` and `deviation` for scaling, `weight` and `trained_on`.

    Numeric terms are named after their `churn_features` columns. If no model was fitted, only channels are listed.
    """
    inputs = model.inputs
    spark = model.inputs.channels.sparkSession
    channel_terms, terms = (
        inputs.channels.selectExpr("slot", f"'{CHANNEL}' AS kind", "channel AS name"),
        [],
    )
    if model.fitted is not None:
        numeric_weights, channel_weights = np.split(
            model.fitted.coefficients.toArray(), [len(inputs.numeric)]
        )
        terms = [
            (NUMBER, name, *inputs.moments[name], weight)
            for name, weight in zip(inputs.numeric, numeric_weights)
        ]
        terms.append((INTERCEPT, None, None, None, model.fitted.intercept))
        if inputs.width:
            channel_params = {
                "slot": np.arange(inputs.width),
                "deviation": inputs.channel_deviations,
                "weight": channel_weights,
            }
            channel_terms = channel_terms.join(
                spark.createDataFrame(pa.table(channel_params)), "slot"
            ).withColumn("mean", F.lit(0.0))
    non_channel_terms = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_TERMS_SCHEMA.names, term)) for term in terms], _TERMS_SCHEMA
        )
    )
    model_terms = non_channel_terms.unionByName(
        channel_terms.drop("slot"), allowMissingColumns=True
    )
    return model_terms.withColumn("trained_on", F.lit(trained_on))


def score_users(model_terms: DataFrame, features: DataFrame) -> DataFrame:
    """Score users with the output of `model_table`, adding `unseen_channel`, `probability` and `predicted`.

    `probability` and `predicted` are null if no model was fitted.
    """
    contribution = F.col("weight") * (1 - F.col("mean")) / F.col("deviation")
    channel_terms = model_terms.where(F.col("kind") == CHANNEL).select(
        F.col("name").alias("channel"), "kind", contribution.alias("term")
    )
    users = lookup_join(
        features.withColumn("channel", F.lower("reg_channel")),
        channel_terms,
        "channel",
        "left",
    )

    non_channel_terms = sorted(model_terms.where(F.col("kind") != CHANNEL).collect())
    margin = (
        F.coalesce("term", F.lit(0.0))
        if non_channel_terms
        else F.lit(None).cast("double")
    )
    for kind, name, mean, stddev, weight, _ in non_channel_terms:
        margin += (
            weight
            if kind == INTERCEPT
            else weight * (F.col(name).cast("double") - mean) / stddev
        )
    scores = {
        "unseen_channel": F.col("kind").isNull(),
        "probability": 1 / (1 + F.exp(-margin)),
    }
    return users.withColumns(scores).select(
        *features.columns, *scores, prediction("probability").alias("predicted")
    )
