"""Find each user's top-k channels by the dot product of their factors, computed in blocks of bounded size.

Users and channels are hash-partitioned into blocks. Each task multiplies a block's factor matrices and returns only the
top-k per user, so the full set of user-channel pairs is never materialized, shuffled or broadcast.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roamlake.operators.ranking import top_per_group

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_SCHEMA = "user_id bigint, channel_id bigint, score double"
USERS_PER_BLOCK = 8_192
CHANNELS_PER_BLOCK = 32_768
SCORES_AT_ONCE = 250_000
# Relative tolerance for floating-point rounding error when comparing scores.
SCORE_TOLERANCE = 1e-12


def top_channels(users: DataFrame, channels: DataFrame, size: int) -> DataFrame:
    """Return each user's top ``size`` channels by ``score``, excluding ``followed`` ones. The lowest id wins ties.

    Both inputs must be materialized and non-empty, with non-negative ``factors``.
    """
    n_blocks = {
        "user_id": math.ceil(users.count() / USERS_PER_BLOCK),
        "channel_id": math.ceil(channels.count() / CHANNELS_PER_BLOCK),
    }

    def group_by_block(df: DataFrame, key: str, other_key: str) -> GroupedData:
        block_id = F.pmod(F.hash(key), F.lit(n_blocks[key])).alias(f"{key}_part")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[other_key] - 1))
        ).alias(f"{other_key}_part")
        return df.select("*", block_id, other_block_ids).groupBy(
            "user_id_part", "channel_id_part"
        )

    blocks = group_by_block(users, "user_id", "channel_id").cogroup(
        group_by_block(channels, "channel_id", "user_id")
    )
    scored = blocks.applyInArrow(
        lambda left, right: _top_channels_in_block(left, right, size), SCORE_SCHEMA
    )
    return top_per_group(
        scored, ["user_id"], [F.desc("score"), "channel_id"], size, "suggestion_rank"
    )


def _factor_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["factors"]).to_numpy().reshape(table.num_rows, -1)


def _top_channels_in_block(users: pa.Table, channels: pa.Table, size: int) -> pa.Table:
    channels = channels.sort_by("channel_id")
    user_ids = users["user_id"].to_numpy()
    channel_ids = channels["channel_id"].to_numpy()
    if not len(user_ids) or not len(channel_ids):
        return pa.table(
            {
                "user_id": user_ids[:0],
                "channel_id": channel_ids[:0],
                "score": np.zeros(0),
            }
        )
    user_factors = _factor_matrix(users)
    channel_factors = _factor_matrix(channels)
    followed = users["followed"].combine_chunks()
    followed_ids = followed.flatten().to_numpy()
    in_block = np.isin(followed_ids, channel_ids)
    mask_rows = followed.value_parent_indices().to_numpy()[in_block]
    mask_cols = np.searchsorted(channel_ids, followed_ids[in_block])
    batch_size = max(1, SCORES_AT_ONCE // len(channel_ids))
    kth = max(len(channel_ids) - size, 0)
    results = []
    for start in range(0, len(user_ids), batch_size):
        scores = user_factors[start : start + batch_size] @ channel_factors.T
        batch_slice = slice(*np.searchsorted(mask_rows, [start, start + batch_size]))
        scores[mask_rows[batch_slice] - start, mask_cols[batch_slice]] = -1
        cutoff = np.maximum(np.partition(scores, kth, axis=1)[:, kth], 0) * (
            1 - SCORE_TOLERANCE
        )
        row, column = np.divmod(
            np.flatnonzero(scores >= cutoff[:, None]) + start * len(channel_ids),
            len(channel_ids),
        )
        # Recompute the sum in factor order so that floating-point rounding does not depend on the block.
        score = (user_factors[row] * channel_factors[column]).cumsum(axis=1)[:, -1]
        top_idx = np.lexsort((column, -score, row))[
            np.arange(len(row)) - np.searchsorted(row, row) < size
        ]
        results.append((row[top_idx], column[top_idx], score[top_idx]))
    row, column, score = map(np.concatenate, zip(*results))
    return pa.table(
        {"user_id": user_ids[row], "channel_id": channel_ids[column], "score": score}
    )
