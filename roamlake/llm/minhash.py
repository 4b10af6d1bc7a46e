"""Word shingling, MinHash signatures (Broder, 1997), and LSH bands and filters derived from a similarity threshold."""

from __future__ import annotations

import functools
import itertools
import math
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlake.llm.batches import apply_scalar_udf
from roamlake.llm.columns import text_or_empty

NUM_HASHES = 128
BYTES_PER_MINHASH = 4
# Target probability of missing a pair at the threshold. Applies separately to LSH banding and the signature filter.
FALSE_NEGATIVE_RATE = 1e-6
SHINGLE_BATCH_SIZE = 256
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The upper 32 bits of factor * x + addend, modulo 2 ** 64, are a strongly universal hash of a 32-bit x.
FACTORS, ADDENDS = (
    np.array(
        [xxhash.xxh64_intdigest(name, seed) for seed in range(NUM_HASHES)], np.uint64
    )
    for name in (b"factor", b"addend")
)


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings: texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def is_reached(
        self, intersection_size: Column, size: Column, other_size: Column
    ) -> Column:
        return 100 * intersection_size.cast("bigint") >= self.percent * (
            size.cast("bigint") + other_size - intersection_size
        )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that keep the miss probability within ``FALSE_NEGATIVE_RATE``."""

        def miss_probability(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (NUM_HASHES // rows)

        return max(
            (
                rows
                for rows in range(1, NUM_HASHES + 1)
                if miss_probability(rows) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def least_agreement(self) -> int:
        """The required number of equal MinHash values, chosen to keep misses within ``FALSE_NEGATIVE_RATE``."""
        threshold = self.percent / 100
        pmf = (
            math.comb(NUM_HASHES, k)
            * threshold**k
            * (1 - threshold) ** (NUM_HASHES - k)
            for k in range(NUM_HASHES + 1)
        )
        return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in itertools.accumulate(pmf))


def sketch(similarity: SimilarityConfig) -> Column:
    """Return a struct of the text's ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""

    def compute_sketch(text: bytes) -> tuple[int, bytes, bytes]:
        hashes = shingle_hashes(text, similarity.shingle_words)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            signature(hashes).tobytes(),
        )

    schema = "n_shingles bigint, digest binary, signature binary"
    return apply_scalar_udf(
        text_or_empty().cast("binary"), lambda: compute_sketch, schema
    )


def shingles(similarity: SimilarityConfig) -> Column:
    """Return the text's full shingle set as an array of hashes."""
    hash_shingles = functools.partial(shingle_hashes, words=similarity.shingle_words)
    return apply_scalar_udf(
        text_or_empty().cast("binary"), lambda: hash_shingles, "array<bigint>"
    )


def buckets(signature_col: Column, similarity: SimilarityConfig) -> Column:
    """Return an array with one LSH bucket hash per band of the signature."""
    band_bytes = similarity.band_rows * BYTES_PER_MINHASH
    bands = range(NUM_HASHES // similarity.band_rows)
    return F.array(
        *[
            F.xxhash64(
                F.lit(band),
                F.substring(signature_col, band * band_bytes + 1, band_bytes),
            )
            for band in bands
        ]
    )


def is_candidate_pair(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two signatures share enough MinHash values to warrant an exact Jaccard comparison."""
    positions = F.sequence(
        F.lit(1), F.lit(NUM_HASHES * BYTES_PER_MINHASH), F.lit(BYTES_PER_MINHASH)
    )
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, BYTES_PER_MINHASH)
        == F.substring(right, pos, BYTES_PER_MINHASH),
    )
    return F.size(matches) >= similarity.least_agreement


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of length ``words``.

    A text with fewer words yields one shingle, and a blank text yields none.
    """
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(token_hashes):
        return token_hashes.view(np.int64)
    n_shingles = max(len(token_hashes) - words, 0) + 1
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(words, len(token_hashes))):
        hashes = (hashes + token_hashes[offset : offset + n_shingles]) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    hashes = np.sort(hashes.view(np.int64))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a set: its minimum under each universal hash function."""
    keys = hashes.view(np.uint64) >> 32
    min_hashes = np.full(NUM_HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
        values = keys[start : start + SHINGLE_BATCH_SIZE, None] * FACTORS
        values += ADDENDS
        np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
    return (min_hashes >> 32).astype("<u4")
