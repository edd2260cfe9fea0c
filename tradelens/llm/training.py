"""Training utilities shared by the classifiers: bounded sampling, a holdout split and an optimiser."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 40


class Sample(NamedTuple):
    """Deduplicated labelled texts, with each label's row count before sampling."""

    texts: list[str]
    labels: list
    population: dict


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_HASH_BUCKETS)) / _NUM_HASH_BUCKETS


def balanced_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> Sample:
    """Take a stratified sample of `text` and `label` rows, splitting both limits equally across labels.

    Rows with a null are dropped and duplicates count once. Both limits are strict: a text larger than its label's
    byte budget is skipped rather than truncated. The result does not depend on how the input is partitioned.
    """
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    valid_rows = labelled.dropna(subset=["text", "label"]).withColumn(
        "bytes", F.octet_length("text")
    )
    totals = valid_rows.groupBy("label").agg(
        F.count("*").alias("all_rows"), F.sum("bytes").alias("all_bytes")
    )
    strata = totals.orderBy(F.desc("all_rows"), "label").limit(max_rows).collect()
    if not strata:
        return Sample([], [], {})

    row_budget = max_rows / len(strata)
    byte_budget = max_bytes / len(strata)
    fractions = [
        (label, min(row_budget / count, byte_budget / max(size, 1)))
        for label, count, size in strata
    ]
    fraction = F.create_map(*(F.lit(value) for pair in fractions for value in pair))[
        F.col("label")
    ]
    sampled = valid_rows.withColumn(
        "draw", deterministic_uniform("text") / fraction
    ).where(f"draw < 1 AND bytes <= {byte_budget}")
    candidates = (
        sampled.select("draw", "label", "bytes", text)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )

    sample = Sample([], [], {label: count for label, count, _ in strata})
    remaining_bytes = max_bytes
    for row in candidates.collect():
        if row.bytes <= remaining_bytes:
            remaining_bytes -= row.bytes
            sample.texts.append(row.text)
            sample.labels.append(row.label)
    return sample


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Gradient descent with momentum and per-parameter adaptive learning rates. Updates the weights in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(array) for array in weights]
        self.squares = [np.zeros_like(array) for array in weights]

    def step(self, *gradients: np.ndarray) -> None:
        self.steps += 1
        step_size = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for weights, first_moment, second_moment, gradient in zip(
            self.weights, self.means, self.squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
