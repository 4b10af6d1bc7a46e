"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is selected with
its position, the rightmost on ties. Two texts that share ``gram + window - 1`` consecutive tokens therefore share a
selected hash, and overlaps shorter than ``gram`` are ignored. Only column expressions are used, so there is no shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName, as_column
from roamlake.llm.columns import let

GRAM_TOKENS = 5
WINDOW_GRAMS = 8
# Scripts written without spaces between words: Thai, Lao, CJK ideographs and kana.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\x00-\x20{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
# Spark copies an array on every append, so the rolling hash is computed in short chunks and restarted for each.
ROLL_GRAMS = 16
POSITION_MASK = 2**31 - 1


def with_fingerprints(
    docs: DataFrame, gram: int = GRAM_TOKENS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Add the ``fingerprint`` of each text.

    It depends only on the text, so null and duplicate ids do not matter. A null or blank text has an empty fingerprint,
    and long texts are not truncated. Empty input gives empty output. An existing ``fingerprint`` column is overwritten;
    other columns pass through.
    """
    return docs.withColumn("fingerprint", fingerprint("text", gram, window))


def fingerprint(
    text: ColumnOrName, gram: int = GRAM_TOKENS, window: int = WINDOW_GRAMS
) -> Column:
    """Return a text's selected n-grams in order, as an array of ``position`` (0-based start token) and ``hash``.

    Tokens are lowercased words, or single characters in scripts without spaces. A text shorter than a full n-gram or
    window is treated as a single one, so the fingerprint is empty only if the text has no tokens.
    """
    if not 0 < gram < 64 or window < 1:
        raise ValueError("a gram has 1 to 63 tokens, and a window at least one gram")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )

    def build_fingerprint(token_hashes: Column) -> Column:
        selected = let(
            _gram_hashes(token_hashes, gram), lambda hashes: _winnow(hashes, window)
        )
        return F.when(F.size(token_hashes) > 0, selected).otherwise(F.array())

    return let(F.transform(tokens, lambda token: F.xxhash64(token)), build_fingerprint)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    hashes_a = as_column(left)["hash"]
    hashes_b = as_column(right)["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(hashes_a, hashes_b)),
        F.size(F.array_union(hashes_a, hashes_b)),
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(column: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            column, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
        ),
        ",",
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _gram_hashes(tokens: Column, gram: int) -> Column:
    """Compute each n-gram's cyclic polynomial hash: rotate the previous hash, XOR the outgoing and incoming tokens."""
    last_start = F.greatest(F.size(tokens) - gram, F.lit(0))

    def append_next_hash(acc: Column, i: Column) -> Column:
        outgoing = _rotate_left(F.get(tokens, i), gram)
        incoming = F.get(tokens, i + gram)
        return F.array_append(
            acc,
            _rotate_left(F.element_at(acc, -1), 1)
            .bitwiseXOR(outgoing)
            .bitwiseXOR(incoming),
        )

    def hash_chunk(start: Column) -> Column:
        terms = [
            _rotate_left(F.zeroifnull(F.get(tokens, start + offset)), gram - 1 - offset)
            for offset in range(gram)
        ]
        initial = F.array(functools.reduce(Column.bitwiseXOR, terms)).cast(
            "array<bigint>"
        )
        positions = F.sequence(start, F.least(start + (ROLL_GRAMS - 1), last_start) - 1)
        return F.when(
            start < last_start, F.aggregate(positions, initial, append_next_hash)
        ).otherwise(initial)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), last_start, F.lit(ROLL_GRAMS)), hash_chunk)
    )


def _winnow(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash. The inverted position replaces the low bits so the rightmost wins ties."""

    def window_minima(keys: Column) -> Column:
        def window_min(start: Column) -> Column:
            return F.least(
                F.get(keys, start),
                *[F.get(keys, start + offset) for offset in range(1, window)],
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(keys) - window, F.lit(0)))
        return F.transform(starts, window_min) if window > 1 else keys

    def drop_consecutive_duplicates(minima: Column) -> Column:
        return F.filter(minima, lambda key, i: ~key.eqNullSafe(F.get(minima, i - 1)))

    def decode_key(key: Column) -> Column:
        position = (POSITION_MASK - key.bitwiseAND(POSITION_MASK)).cast("int")
        return F.struct(
            position.alias("position"), F.get(hashes, position).alias("hash")
        )

    keys = F.transform(
        hashes, lambda value, i: value.bitwiseOR(POSITION_MASK).bitwiseXOR(i)
    )
    return F.transform(
        let(let(keys, window_minima), drop_consecutive_duplicates), decode_key
    )
