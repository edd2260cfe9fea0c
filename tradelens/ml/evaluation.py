"""Exact evaluation metrics for churn scores and predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName, as_column
from tradelens.functions.money import zero_if_null, percent, safe_divide
from tradelens.ml.features import LABEL
from tradelens.operators.quantiles import with_ntiles
from tradelens.operators.ranking import with_running_totals

CLASS_NAMES = ("retained", "churned")


def roc_auc(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per score column: the fraction of churned-retained pairs ranked correctly, with ties as half.

    Running totals count the pairs without a cross join, since churned users at each distinct score outrank all retained
    users with lower scores. `auc` is null if either class is empty. Rows with a null score are excluded.
    """
    counts_by_score = (
        df.unpivot(LABEL, list(score_cols), "score_name", "score")
        .dropna()
        .groupBy("score_name", "score")
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("positives"),
            F.count_if(F.col(LABEL) == 0).alias("negatives"),
        )
    )
    cumulative_counts = with_running_totals(
        counts_by_score,
        ["score"],
        {"negatives_so_far": F.col("negatives")},
        by=["score_name"],
    )
    score_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(score_cols))).alias("score_name")
    )
    doubled_concordant_pairs = F.col("positives").cast("decimal(19,0)") * (
        2 * F.col("negatives_so_far") - F.col("negatives")
    )
    return (
        cumulative_counts.unionByName(score_names, allowMissingColumns=True)
        .groupBy("score_name")
        .agg(
            zero_if_null(F.sum("positives")).alias("positives"),
            zero_if_null(F.sum("negatives")).alias("negatives"),
            safe_divide(
                F.sum(doubled_concordant_pairs),
                2.0 * F.sum("positives") * F.sum("negatives"),
            ).alias("auc"),
        )
    )


def classification_report(df: DataFrame, prediction_col: ColumnOrName) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and overall accuracy.

    A metric with a zero denominator is 0. Rows with a null prediction are excluded.
    """
    actual = F.col(LABEL)
    predicted = as_column(prediction_col)
    class_counts = [
        F.struct(
            F.lit(name).alias("class_name"),
            F.count_if(actual == label).alias("support"),
            F.count_if(predicted == label).alias("guessed"),
            F.count_if((actual == label) & (predicted == label)).alias("correct"),
        )
        for label, name in enumerate(CLASS_NAMES)
    ]
    counts = df.where(predicted.isNotNull()).agg(
        F.count("*").alias("users"),
        zero_if_null(safe_divide(F.count_if(actual == predicted), F.count("*"))).alias(
            "accuracy"
        ),
        F.array(*class_counts).alias("classes"),
    )
    metrics = {
        "precision": safe_divide("correct", "guessed"),
        "recall": safe_divide("correct", "support"),
        "f1": safe_divide(F.expr("2 * correct"), F.expr("guessed + support")),
    }

    # Every report row is a weighted sum over classes: each class contributes to its own row and to both averages.
    report_labels = F.array("class_name", F.lit("macro_avg"), F.lit("weighted_avg"))
    weights = F.array(
        F.lit(1.0), F.lit(1 / len(CLASS_NAMES)), safe_divide("support", "users")
    )
    return (
        counts.select("users", "accuracy", F.inline("classes"))
        .select(
            "*",
            F.explode(F.map_from_arrays(report_labels, weights)).alias(
                "label", "weight"
            ),
        )
        .groupBy("label")
        .agg(
            *[
                zero_if_null(F.sum(value * F.col("weight"))).alias(name)
                for name, value in metrics.items()
            ],
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def lift_by_decile(df: DataFrame, score_col: str) -> DataFrame:
    """Compute lift and cumulative gains for each decile of scored users, highest scores first.

    `lift` is the decile's churn rate divided by the overall rate. `captured_pct` is the cumulative percent of churners.
    """
    scored = df.select("user_id", LABEL, score_col).dropna()
    deciles = (
        with_ntiles(scored, {"decile": -F.col(score_col)}, "user_id", 10)
        .groupBy("decile")
        .agg(
            F.count("*").alias("users"),
            F.sum(LABEL).alias("churners"),
            F.avg(score_col).alias("mean_score"),
        )
    )
    total_users, total_churners = (
        F.sum(name).over(Window.partitionBy()) for name in ("users", "churners")
    )
    return deciles.withColumns(
        {
            "lift": safe_divide(
                safe_divide("churners", "users"),
                safe_divide(total_churners, total_users),
            ),
            "captured_pct": percent(
                F.sum("churners").over(Window.orderBy("decile")), total_churners
            ),
        }
    )
