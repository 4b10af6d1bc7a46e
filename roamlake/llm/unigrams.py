"""A word unigram model with exact counts, as a baseline for scoring texts.

The most frequent words are looked up in a bounded in-memory table inside each task. Only the remaining words are joined
with the counts table, so the join shuffles few tokens and avoids skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.batches import map_texts, apply_array_udf
from roamlake.llm.columns import exactly, text_or_empty
from roamlake.operators.skew import lookup_join
from roamlake.scratch import materialize

PSEUDO_COUNT = 0.5
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 64
RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_common_words: int = MAX_COMMON_WORDS,
    **extra_scores: Column,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``base_score``.

    A text is tokenized into ASCII-lowercased words plus one end-of-text token. The score is their log10 probability
    under the counts from ``train_docs``, with add-0.5 smoothing and one extra type for out-of-vocabulary words.
    ``max_common_words`` only affects shuffle volume. Other text scores passed as ``extra_scores`` are added to the
    output and share the same Python worker.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Every row is counted and
    returned, even with a null or duplicate id. Without training rows all scores are 0; empty input gives empty output.
    Other columns pass through unless their names collide with a result column.
    """
    counts = materialize(word_counts(train_docs))
    n_docs = train_docs.count()
    vocab_size, n_words = counts.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    smoothed_total = n_words + n_docs + PSEUDO_COUNT * (vocab_size + bool(n_docs) + 1)
    extra_cols = [column.alias(name) for name, column in extra_scores.items()]
    passthrough = F.struct(
        *map(exactly, docs.drop("text", *RESULT_COLUMNS, *extra_scores).columns),
        *extra_cols,
    )
    common_stats = _common_word_stats(_common_words(counts, max_common_words))
    doc_stats = materialize(
        docs.select(passthrough.alias("row"), common_stats.alias("tally")).select(
            "row", "tally.*", F.monotonically_increasing_id().alias("number")
        )
    )
    rare_stats = (
        lookup_join(
            doc_stats.select("number", F.explode("others").alias("word")),
            counts,
            ["word"],
        )
        .groupBy("number")
        .agg(
            F.count("count").alias("rare"),
            F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("words") + 1
    n_known = F.col("common") + F.zeroifnull("rare")
    oov_log_sum = (F.col("words") - n_known) * math.log10(PSEUDO_COUNT)
    log_sum = (
        F.col("common_logs")
        + F.zeroifnull("rare_logs")
        + oov_log_sum
        + math.log10(n_docs + PSEUDO_COUNT)
    )
    return doc_stats.join(rare_stats, "number", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (n_known + min(n_docs, 1)).alias("n_known"),
        F.lit(n_words + n_docs).cast("bigint").alias("train_tokens"),
        (log_sum - n_tokens * math.log10(smoothed_total)).alias("base_score"),
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` across all texts."""

    def count_slices(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in slices:
            yield pa.record_batch(
                pc.value_counts(_split_words(texts)[0]).flatten(), ["word", "count"]
            )

    per_slice_counts = map_texts(docs, count_slices, "word string, count bigint")
    return per_slice_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, along with the index of the text each came from."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        tokens.value_parent_indices().filter(is_word).to_numpy(),
    )


def _common_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, using a histogram of counts to pick the cutoff."""
    short_words = counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    count_bucket = F.floor(8 * F.log2("count")).alias("grade")
    remaining = max_words
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_words) < 0:
            return short_words.filter(count_bucket > bucket).toArrow()
    return short_words.toArrow()


def _common_word_stats(counts: pa.Table) -> Column:
    """Count each text's ``words`` and ``common`` words, sum the common words' log counts, and list the ``others``."""
    vocab = counts["word"].combine_chunks()
    log_counts = np.log10(counts["count"].to_numpy() + PSEUDO_COUNT)

    def compute_stats(texts: pa.Array) -> pa.Array:
        words, text_idx = _split_words(texts)
        vocab_idx = pc.index_in(words, vocab)
        hit_text_idx = text_idx[vocab_idx.is_valid().to_numpy(zero_copy_only=False)]
        totals = np.bincount(text_idx, minlength=len(texts))
        hits = np.bincount(hit_text_idx, minlength=len(texts))
        sums = np.bincount(
            hit_text_idx, log_counts[vocab_idx.drop_null().to_numpy()], len(texts)
        ).astype(float)
        others = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(totals - hits)), words.filter(vocab_idx.is_null())
        )
        return pa.StructArray.from_arrays(
            [totals, hits, sums, others], ["words", "common", "common_logs", "others"]
        )

    schema = "words bigint, common bigint, common_logs double, others array<string>"
    return apply_array_udf(text_or_empty(), lambda: compute_stats, schema)
