"""Helpers for ordering, renaming and joining the two sides of a pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.operators.skew import lookup_join

PAIR_KEYS = ["user_left", "user_right"]


def user_pair(
    user_col: str = "user_id", other_col: str = "other_user_id"
) -> list[Column]:
    """Order two users as ``user_left <= user_right``, giving the pair one canonical key regardless of direction."""
    return [
        F.least(user_col, other_col).alias("user_left"),
        F.greatest(user_col, other_col).alias("user_right"),
    ]


def add_other_prefix(df: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except the join keys with ``other_``."""
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


def join_both_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Join ``users`` to both sides of materialized pairs, prefixing the right with ``other_``. Hot keys are salted."""
    with_left_user = lookup_join(
        pairs, users.withColumnRenamed("user_id", "user_left"), ["user_left"]
    )
    right_users = add_other_prefix(users).withColumnRenamed(
        "other_user_id", "user_right"
    )
    return lookup_join(with_left_user, right_users, ["user_right"], like=pairs)


def to_bidirectional_edges(
    pairs: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Return one edge in each direction for every pair, using the first two columns as the endpoints."""
    left, right, *rest = map(F.col, pairs.columns)
    directions = [
        F.struct(left.alias(src), right.alias(dst)),
        F.struct(right.alias(src), left.alias(dst)),
    ]
    return pairs.select(F.inline(F.array(*directions)), *rest)
