"""Score texts by how well a context-mixing model of the corpus compresses them.

Training scans the corpus once to build a table of byte n-gram counts, which Spark aggregates into per-context bit
counts. The mixer and its adaptive probability map are then trained online on shards of the same table, and the shard
parameters are averaged. The trained model has a fixed size and is frozen during scoring, so a score is independent of
the other texts and of the partitioning.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.batches import SLICE_BYTES, map_texts, apply_array_udf
from roamlake.llm.bit_mixer import (
    CONTEXT_BYTES,
    ORDERS,
    TABLE_OFFSETS,
    code_lengths,
    initial_params,
    learn,
    context_slot,
)
from roamlake.llm.columns import text_or_empty
from roamlake.scratch import materialize

# This byte never occurs in valid UTF-8. It pads the initial context and is predicted once as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"
GRAM_MASK = 256 ** (CONTEXT_BYTES + 1) - 1
# Bit counts with a larger total are scaled down to this one, preserving their ratio while fitting in 16 bits.
MAX_BIT_COUNT = 30_000
GRAMS_PER_SHARD = 150_000
MAX_EXAMPLES_PER_GRAM = 2**16


class MixingModel(NamedTuple):
    counts: np.ndarray
    cells: np.ndarray

    def bits(self, texts: pa.Array) -> pa.Array:
        """Return the code length of each text in bits. Each distinct n-gram is evaluated once per block."""
        lengths = []
        for block in _iter_gram_blocks(texts):
            dict_encoded = pc.dictionary_encode(block)
            bits_per_gram = code_lengths(
                dict_encoded.dictionary.to_numpy(), self.counts, self.cells
            )
            lengths.append(pc.take(bits_per_gram, dict_encoded.indices).to_numpy())
        sizes = pc.binary_length(texts).to_numpy() + 1
        return pa.array(
            np.add.reduceat(
                np.concatenate(lengths), np.cumsum(sizes) - sizes, dtype=np.float64
            )
        )


def score(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full ASCII-lowercased text) and ``bits_per_byte``.

    The end-of-text marker counts as one extra byte, so null and empty texts also get a score. Only ``text`` is read, so
    document ids may be null or duplicated. Empty input yields empty output. Other columns are preserved unless they
    share a name with an output column.
    """
    return docs.withColumns(score_columns(model))


def score_columns(model: MixingModel) -> dict[str, Column]:
    """Return the output columns of ``score`` as expressions over the ``text`` column."""
    bits = apply_array_udf(text_or_empty(), lambda: model.bits, "double")
    return {
        "score": -math.log10(2) * bits,
        "bits_per_byte": bits / (F.octet_length(text_or_empty()) + 1),
    }


def train(docs: DataFrame) -> MixingModel:
    """Train on every byte of ``text``, treating null as empty. Empty input yields a model of eight bits per byte."""
    grams = materialize(gram_counts(docs))
    counts = _bit_counts(grams)
    return MixingModel(counts, _fit_params(grams, counts))


def gram_counts(docs: DataFrame) -> DataFrame:
    """Count the byte n-grams in the texts, returning ``gram`` and ``count`` columns."""

    def count_block_grams(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in batches:
            for block in _iter_gram_blocks(texts):
                yield pa.record_batch(
                    pc.value_counts(block).flatten(), ["gram", "count"]
                )

    partial_counts = map_texts(docs, count_block_grams, "gram bigint, count bigint")
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _iter_gram_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the n-gram ending at each byte and end-of-text marker, in order and in blocks of bounded size."""
    lowered = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    windows = [
        np.ndarray(
            len(text) + 1, ">i8", BOUNDARY_BYTE * 7 + text + BOUNDARY_BYTE, strides=1
        )
        for text in lowered
    ]
    # The windows are overlapping strided views; those of a single long text are never copied in full.
    all_windows = windows[0] if len(windows) == 1 else np.concatenate(windows)
    for offset in range(0, len(all_windows), SLICE_BYTES):
        yield pa.array(all_windows[offset : offset + SLICE_BYTES] & GRAM_MASK)


def _bit_counts(grams: DataFrame) -> np.ndarray:
    """Count the zero and one bits that follow the contexts mapped to each slot."""

    def get_observations(order: int) -> DataFrame:
        truncated = grams.groupBy(
            (F.col("gram") % 256 ** (order + 1)).alias("gram")
        ).agg(F.sum("count").alias("count"))
        byte = F.col("gram") % 256 + 256
        bits = truncated.withColumn(
            "known",
            F.explode(F.array(*[F.shiftright(byte, shift) for shift in range(8)])),
        )
        slot = context_slot(order, F.shiftright("gram", 8), F.shiftright("known", 1))
        return bits.select(
            slot.cast("int").alias("slot"),
            "count",
            F.expr("known % 2 * count").alias("ones"),
        )

    total, ones = F.sum("count"), F.sum("ones")
    scale = F.least(MAX_BIT_COUNT / total, F.lit(1))
    slot_counts = (
        functools.reduce(DataFrame.union, map(get_observations, ORDERS))
        .groupBy("slot")
        .agg(
            *[F.ceil(count * scale).cast("smallint") for count in (total - ones, ones)]
        )
        .toDF("slot", "zeros", "ones")
    )
    counts = np.zeros((TABLE_OFFSETS[-1], 2), np.int16)
    for batch in slot_counts.toArrow().to_batches():
        counts[batch["slot"].to_numpy()] = np.column_stack(
            [batch["zeros"], batch["ones"]]
        )
    return counts


def _fit_params(grams: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Fit the parameters on randomly ordered shards of n-grams and take their weighted average.

    Frequent n-grams are split into multiple training examples of roughly average weight.
    """
    params = initial_params()
    num_grams, avg_count = grams.agg(F.count("*"), F.avg("count")).first()
    if not num_grams:
        return params

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        values, evidence = learn(
            shard["gram"].to_numpy(), shard["weight"].to_numpy(), counts
        )
        return pa.table(
            {"cell": np.arange(len(values)), "value": values, "evidence": evidence}
        ).filter(evidence > 0)

    num_shards = math.ceil(num_grams / GRAMS_PER_SHARD)
    repeats = F.least(F.ceil(F.col("count") / avg_count), F.lit(MAX_EXAMPLES_PER_GRAM))
    examples = (
        grams.select(
            "gram",
            (F.col("count") / avg_count / repeats).alias("weight"),
            F.explode(F.sequence(F.lit(1), repeats)),
        )
        .select("gram", "weight", F.xxhash64("gram", "col").alias("lot"))
        .withColumn("shard", F.pmod("lot", F.lit(num_shards)))
    )
    averaged = (
        examples.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell bigint, value float, evidence double")
        .groupBy("cell")
        .agg(F.expr("sum(value * evidence) / sum(evidence)").alias("value"))
        .toArrow()
    )
    params[averaged["cell"].to_numpy()] = averaged["value"].to_numpy()
    return params
