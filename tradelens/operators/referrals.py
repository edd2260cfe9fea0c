"""Referral graph operators: each user's root referrer and each referrer's downline totals.

Both traversals use pointer jumping. Each iteration doubles the number of generations that a user's pointer skips, so a
chain of depth d takes about log2(d) iterations, each over the users who have not reached a root yet. No iteration
enumerates all ancestor-descendant pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.money import exact_subtract, zero_if_null, total
from tradelens.operators.joins import lookup_join, union_all
from tradelens.sources.scratch import materialize

# One iteration: takes the active rows, all rows and the jump distance in generations, and returns the updated rows.
PointerJumpStep = Callable[[DataFrame, DataFrame, int], DataFrame]


def _parents(users: DataFrame) -> DataFrame:
    """Return `user_id` and `ancestor` for users whose referrer exists in `users`."""
    referred = users.where("referrer_id IS NOT NULL").select(
        "user_id", F.col("referrer_id").alias("ancestor")
    )
    return lookup_join(
        referred, users.select(F.col("user_id").alias("ancestor")), "ancestor"
    )


def _pointer_jump_until_converged(
    initial: DataFrame, jump_step: PointerJumpStep
) -> DataFrame:
    """Apply `jump_step` until no more rows can be resolved, and return all rows.

    `ancestor` is the user exactly `generations` levels up, or null if the chain is shorter, which marks the row as
    resolved. Tree depths are contiguous, so once an iteration resolves nothing, all active rows are in or below a cycle.
    """
    current, resolved = materialize(initial), []
    generations, prev_active_count = 1, None
    while True:
        active = current.where("ancestor IS NOT NULL")
        active_count = active.count()
        all_rows = union_all([*resolved, current])
        if active_count in (0, prev_active_count):
            return all_rows
        resolved.append(current.where("ancestor IS NULL"))
        current = materialize(jump_step(active, all_rows, generations))
        generations = generations * 2
        prev_active_count = active_count


def _join_ancestor(
    climbing: DataFrame, lookup_df: DataFrame, *columns: str
) -> DataFrame:
    """Add the struct `above` with `ancestor` and `columns` from the ancestor's row in `lookup_df`; null if unmatched."""
    ancestors = lookup_df.select(
        F.col("user_id").alias("ancestor"),
        F.struct("ancestor", *columns).alias("above"),
    )
    return lookup_join(climbing, ancestors, "ancestor", "left")


def _propagate_roots(
    climbing: DataFrame, everyone: DataFrame, generations: int
) -> DataFrame:
    """Advance `root_id` to the highest ancestor reached. Roots have no row, so an unmatched ancestor is the root."""
    return _join_ancestor(climbing, everyone, "root_id", "depth").select(
        "user_id",
        "above.ancestor",
        F.coalesce("above.root_id", "ancestor").alias("root_id"),
        (zero_if_null("above.depth") + generations).alias("depth"),
    )


def referral_roots(users: DataFrame) -> DataFrame:
    """Return each user's root referrer, depth and root channel. Users in or below a cycle (`looped`) get nulls."""
    initial = _parents(users).withColumns(
        {"root_id": F.col("ancestor"), "depth": F.lit(1)}
    )
    has_root = F.col("ancestor").isNull()
    user_roots = (
        users.select("user_id")
        .join(
            _pointer_jump_until_converged(initial, _propagate_roots), "user_id", "left"
        )
        .withColumn("root_id", F.coalesce("root_id", "user_id"))
    )
    channels = users.select(F.col("user_id").alias("root_id"), "reg_channel")
    return lookup_join(user_roots, channels, "root_id").select(
        "user_id",
        F.when(has_root, F.col("root_id")).alias("root_id"),
        F.when(has_root, zero_if_null("depth")).alias("depth"),
        F.when(has_root, F.lower("reg_channel")).alias("root_channel"),
        (~has_root).alias("looped"),
    )


def _aggregate_subtrees(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("user_id").agg(
        F.max("ancestor").alias("ancestor"),
        F.sum("invites").alias("invites"),
        F.sum("members").alias("members"),
        F.max("height").alias("height"),
        total("fee").alias("fee"),
        total("own_fee").alias("own_fee"),
    )


def _propagate_subtree_totals(
    climbing: DataFrame, _everyone: DataFrame, generations: int
) -> DataFrame:
    """Add each active row's totals, which cover the first `generations` levels of its subtree, to its ancestor's."""
    contributions = climbing.select(
        F.col("ancestor").alias("user_id"),
        F.lit(int(generations == 1)).alias("invites"),
        "members",
        (F.col("height") + generations).alias("height"),
        "fee",
    )
    advanced = _join_ancestor(climbing, climbing).withColumn(
        "ancestor", F.col("above.ancestor")
    )
    return _aggregate_subtrees(
        advanced.unionByName(contributions, allowMissingColumns=True)
    )


def referral_downlines(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Return direct invites and downline size, depth and fees per referrer, excluding those in or below a cycle."""
    fee = zero_if_null("fee")
    initial_totals = {
        "invites": F.lit(0),
        "members": F.lit(1),
        "height": F.lit(0),
        "fee": fee,
        "own_fee": fee,
    }
    initial = (
        _parents(users)
        .join(totals.select("user_id", "fee"), "user_id", "left")
        .withColumns(initial_totals)
    )
    subtrees = _aggregate_subtrees(
        _pointer_jump_until_converged(initial, _propagate_subtree_totals)
    )
    # Subtract the user's own contribution. Only referred users have one, as roots have no initial row.
    return subtrees.where("ancestor IS NULL AND invites > 0").select(
        "user_id",
        F.col("invites").alias("direct_invites"),
        (F.col("members") - F.isnotnull("own_fee").cast("int")).alias("downline_users"),
        F.col("height").alias("downline_depth"),
        exact_subtract("fee", zero_if_null("own_fee")).alias("downline_fee"),
    )
