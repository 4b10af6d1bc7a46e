"""Compute row-level changes between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``.

    The result has the keys, ``change``, the new values (null for a delete) and the old values in the struct ``old``.
    Value comparison is null-safe.
    """
    value_columns = [name for name in new_df.columns if name not in keys]
    joined = old_df.select(*keys, F.struct(*value_columns).alias("old")).join(
        new_df.select(*keys, F.struct(*value_columns).alias("new")), list(keys), "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), INSERT)
        .when(F.col("new").isNull(), DELETE)
        .when(F.col("old") != F.col("new"), UPDATE)
    )
    return joined.select(*keys, change_type.alias("change"), "new.*", "old").filter(
        F.col("change").isNotNull()
    )
