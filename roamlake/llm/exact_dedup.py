"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits every group on the next chunk of text (the radix digit); a group is
resolved once it has a single member or its texts are exhausted. Texts are thus compared byte for byte, never by hash.
Most documents are resolved within their first few bytes, and the digit width grows with each pass, so the number of
passes is logarithmic in the length of the longest common prefix.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.llm.columns import exactly, lower_ascii, text_or_empty
from roamlake.llm.documents import broadcast_if_small, deduplicate_by_key
from roamlake.scratch import materialize
from roamlake.session import get_shuffle_partitions

FIRST_DIGIT_CHARS = 128
DIGIT_GROWTH = 12
MAX_DIGIT_CHARS = 2**28
ROWS_PER_SALT = 64
BRANCH_KEYS = ["group", "digit", "ended"]


def exact_duplicate_groups(
    docs: DataFrame, ignore_case: bool = True, digit_chars: int = FIRST_DIGIT_CHARS
) -> DataFrame:
    """Replace ``text`` with ``keep_id`` (the largest id with the same text), ``group_size`` in rows, and ``kept``.

    ``ignore_case`` applies to ASCII letters only. Null text is treated as empty, and texts are compared in full
    regardless of length. Null ids rank lowest. Duplicate rows are all counted and get the same result. Empty input
    yields empty output. Other columns are preserved unless they share a name with an output column.
    """
    passthrough_cols = docs.drop("text", "keep_id", "group_size", "kept").columns
    max_salts = get_shuffle_partitions(docs.sparkSession)
    unresolved = docs.select(
        F.struct(*map(exactly, passthrough_cols)).alias("row"),
        text_or_empty().alias("rest"),
        F.lit(0).cast("bigint").alias("group"),
        F.lit(max_salts * ROWS_PER_SALT).alias("group_size"),
    )
    resolved = []
    while not resolved or not unresolved.isEmpty():
        num_chars = min(digit_chars * DIGIT_GROWTH ** len(resolved), MAX_DIGIT_CHARS)
        digits = _next_digits(unresolved, num_chars, ignore_case, max_salts)
        branches = materialize(_shared_branches(digits))
        # Only the first pass joins the full corpus to short digits; later passes join two sides of similar size.
        branches = (
            branches.hint("merge")
            if resolved
            else broadcast_if_small(branches, F.length("digit"))
        )
        assigned = materialize(_assign_child_groups(digits, branches))
        resolved.append(assigned.filter("group IS NULL"))
        unresolved = assigned.filter("group IS NOT NULL")
    is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    return functools.reduce(DataFrame.union, resolved).select(
        "row.*", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return exactly one unmodified row per distinct text, as selected by ``exact_duplicate_groups``."""
    # The hash is only used to distinguish different texts that share an id.
    key = F.struct(
        "doc_id",
        F.xxhash64(
            lower_ascii(text_or_empty()) if ignore_case else text_or_empty()
        ).alias("variant"),
    )
    return deduplicate_by_key(
        docs,
        key,
        exact_duplicate_groups(
            docs.select("doc_id", "text", key.alias("doc")), ignore_case
        ),
    )


def _next_digits(
    df: DataFrame, num_chars: int, ignore_case: bool, max_salts: int
) -> DataFrame:
    """Split the next ``num_chars`` characters off each text as a binary digit, and salt large groups to limit skew."""
    prefix = F.substring("rest", 1, num_chars)
    remainder = F.substr("rest", F.lit(num_chars + 1))
    num_salts = F.least(F.ceil(F.col("group_size") / ROWS_PER_SALT), F.lit(max_salts))
    return df.select(
        "row",
        "group",
        (lower_ascii(prefix) if ignore_case else prefix).cast("binary").alias("digit"),
        (F.octet_length(prefix) == F.octet_length("rest")).alias("ended"),
        F.pmod(F.xxhash64("row.doc_id"), num_salts).alias("salt"),
        remainder.alias("rest"),
    )


def _shared_branches(digits: DataFrame) -> DataFrame:
    """Return branches shared by multiple rows, once per salt in use, with a unique ``child`` group id per branch.

    Ids are generated after the final shuffle, so a retried task cannot reuse the ids of another task.
    """
    branch_window = Window.partitionBy(*BRANCH_KEYS)
    return (
        digits.groupBy(*BRANCH_KEYS, "salt")
        .agg(F.count("*").alias("rows"), F.max("row.doc_id").alias("last_id"))
        .repartition(*BRANCH_KEYS)
        .withColumn("number", F.monotonically_increasing_id())
        .select(
            *BRANCH_KEYS,
            "salt",
            F.min("number").over(branch_window).alias("child"),
            F.sum("rows").over(branch_window).alias("group_size"),
            F.max("last_id").over(branch_window).alias("keep_id"),
        )
        .filter("group_size > 1")
    )


def _assign_child_groups(digits: DataFrame, branches: DataFrame) -> DataFrame:
    """Assign each row to its child group. For resolved rows, ``group`` and the remaining text are set to null."""
    is_unresolved = F.col("child").isNotNull() & ~F.col("ended")
    return digits.join(branches, [*BRANCH_KEYS, "salt"], "left").select(
        "row",
        F.when(is_unresolved, F.col("rest")).alias("rest"),
        F.when(is_unresolved, F.col("child")).alias("group"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "row.doc_id").alias("keep_id"),
    )
