"""Skew-aware joins and union helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.sizing import (
    fits_broadcast,
    filter_hot_keys,
    estimate_hot_keys,
)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fact_count: str | None = None,
) -> DataFrame:
    """Inner- or left-join facts to a dimension with few rows per join key.

    A dimension that passes the size check is broadcast, so the facts are not shuffled. A larger one uses a salted
    shuffle join: each hot key's facts are spread across several tasks and its dimension rows are replicated to each.
    Hot keys are estimated from a sample of the facts, unless `fact_count` names a dimension column of per-key counts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    hot_keys = F.broadcast(
        filter_hot_keys(dimension, keys, fact_count)
        if fact_count
        else estimate_hot_keys(facts, keys)
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    # Salt by input partition id rather than a random number, so a row keeps the same salt when a task is retried.
    partition_id = F.spark_partition_id()
    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(
        "_salt", F.when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    )
    salted_dim = dimension.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_slices")
        .join(salted_dim.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
