"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Lines are hashed once and added to a ``LineHashIndex`` in batches. Only hashes and line numbers are shuffled; the texts
are read a second time to remove the duplicate lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.columns import WHITE_SPACE, let, lower_ascii, text_or_empty
from roamlake.llm.documents import (
    broadcast_if_small,
    document_key,
    id_range_boundaries,
    look_up,
)
from roamlake.llm.sorted_runs import LINE_HASH_COLUMNS, LineHashIndex
from roamlake.operators.skew import lookup_join
from roamlake.scratch import materialize, new_scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
NUM_BATCHES = 4
LINES_PER_SALT = 1_000


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_chars`` code
    points that appears under at least ``min_documents`` distinct ids is kept only in the document with the largest id,
    where all occurrences are retained. The corpus is processed in ``batches`` by descending id; the batch count does
    not affect the result.

    Null or empty text counts as one empty line and is left unchanged; text length is unlimited. Rows that share an id
    count as one document, as do all rows with a null id, which ranks lowest. Every input row is returned. Empty input
    yields empty output. Other columns are preserved unless they share a name with an output column.
    """
    return _remove_lines(
        docs, _find_duplicate_lines(docs, min_chars, min_documents, batches)
    )


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Like ``dedup_lines``, but only update ``text``, without adding the count columns."""
    return _remove_lines(
        docs,
        _find_duplicate_lines(docs, min_chars, min_documents, batches),
        with_counts=False,
    )


def dedup_batch(
    docs: DataFrame, index: LineHashIndex, batch_id: int, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like ``dedup_lines``, but incremental over numbered batches: a line is kept only where it was first seen."""
    lines = materialize(hashed_lines(docs, min_chars))
    index.add(batch_id, lines)
    return _remove_lines(docs, index.repeats(lines))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, line number and 128-bit hash of each trimmed line of at least ``min_chars``."""
    numbered = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(WHITE_SPACE))
    keyed = numbered.filter(F.length(stripped) >= min_chars).select(
        "doc", "line", lower_ascii(stripped).alias("key")
    )
    hash_cols = [
        F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS
    ]
    return keyed.select(
        F.col("doc.doc_id").cast("bigint").alias("doc_id"), "doc", "line", *hash_cols
    )


def _find_duplicate_lines(
    docs: DataFrame, min_chars: int, min_documents: int, batches: int
) -> DataFrame:
    """Find the lines to drop: those kept in another document and present in at least ``min_documents`` documents."""
    lines = materialize(hashed_lines(docs, min_chars))
    index = LineHashIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-runs")
    )
    for batch_id, batch_filter in enumerate(_descending_batch_filters(lines, batches)):
        index.add(batch_id, lines.filter(batch_filter))
    duplicates = materialize(index.repeats(lines))
    doc_freqs = duplicates.groupBy(*LINE_HASH_COLUMNS).agg(
        (F.count_distinct(F.struct("doc_id")) + 1).alias("holders")
    )
    frequent_hashes = materialize(
        doc_freqs.filter(F.col("holders") >= min_documents).select(*LINE_HASH_COLUMNS)
    )
    return lookup_join(
        duplicates, frequent_hashes, LINE_HASH_COLUMNS, "left_semi", LINES_PER_SALT
    )


def _descending_batch_filters(lines: DataFrame, batches: int) -> list[Column]:
    """Build filters that partition the lines into descending id ranges, with null ids in the lowest range."""
    doc_id = F.col("doc_id")
    conditions = []
    is_unassigned = F.lit(True)
    for lower_bound in reversed(id_range_boundaries(lines, batches)[1:]):
        conditions.append(is_unassigned & (doc_id >= lower_bound))
        is_unassigned = doc_id < lower_bound
    return [*conditions, is_unassigned | doc_id.isNull()]


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool = True
) -> DataFrame:
    removals = materialize(
        lines_to_drop.groupBy("doc").agg(F.collect_set("line").alias("lines"))
    )
    lines = F.split(text_or_empty(), "\n")

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(all_lines: Column) -> Column:
            keep_indices = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), removal["lines"]
            )
            return F.array_join(
                F.transform(keep_indices, lambda i: F.get(all_lines, i)), "\n"
            )

        counts = {
            "n_lines": F.size(lines),
            "n_dropped": F.zeroifnull(F.array_size(removal["lines"])),
        }
        text = F.when(removal.isNull(), F.col("text")).otherwise(
            let(lines, join_remaining_lines)
        )
        return {"text": text} | {
            name: count.cast("bigint") for name, count in counts.items() if with_counts
        }

    return look_up(
        docs,
        document_key(),
        broadcast_if_small(removals, 4 * F.size("lines")),
        build_output_columns,
    )
