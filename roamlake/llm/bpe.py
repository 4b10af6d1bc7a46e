"""Byte-level byte-pair encoding (BPE) using dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is a valid encoding of its own bytes. Each
prefix of a piece therefore has exactly one valid last token: the one compatible with the token preceding it.
Backtracking through a table of these tokens, one per byte, yields the encoding. Entries for unchanged prefixes remain
valid after appends and edits.

Token ids are stored in the format training jobs read: little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import math
import struct
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName, as_column
from roamlake.llm.batches import BoundedCache, apply_scalar_udf
from roamlake.llm.columns import text_or_empty

# Standard pre-tokenization pattern: splits text into contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
MAX_CACHE_ENTRIES = 170_000
# Pieces that share a prefix of this many bytes reuse its cached last-token table.
HEAD_BYTES = 5


class Vocabulary(NamedTuple):
    """Token ranks, which double as token ids, and the pattern that splits text into separately encoded pieces."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one Base64 token and its rank per line. Executors do not need access to the file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens``. Special tokens are encoded as ordinary text.

    Null or empty text yields no tokens, and runtime is proportional to text or piece length. Only ``text`` is read, so
    document ids may be null or duplicated. Empty input yields empty output. Other columns are preserved unless they
    share a name with an output column.
    """
    token_ids = apply_scalar_udf(
        text_or_empty(), lambda: PrefixEncoder(vocabulary).encode, "binary"
    )
    return _with_token_count(docs.withColumn("token_ids", token_ids))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Nulls propagate, and unknown ids raise an error."""
    return encoded.withColumn(
        "decoded",
        apply_scalar_udf(
            F.col("token_ids"), lambda: _make_decoder(vocabulary), "binary"
        ),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""

    def make_round_trip() -> Callable[[str], tuple[bytes, bytes]]:
        encoder = PrefixEncoder(vocabulary)
        decoder = _make_decoder(vocabulary)
        return lambda text: (token_ids := encoder.encode(text), decoder(token_ids))

    result = apply_scalar_udf(
        text_or_empty(), make_round_trip, "token_ids binary, decoded binary"
    )
    return _with_token_count(
        docs.withColumns(
            {"token_ids": result["token_ids"], "decoded": result["decoded"]}
        )
    )


def encode_revisable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but also add the ``last_tokens`` table that ``revise`` needs for incremental encoding."""
    return _revise_encoding(docs, vocabulary, F.lit(""), F.lit(b""), "text")


def revise(
    encoded: DataFrame, new_text: ColumnOrName, vocabulary: Vocabulary
) -> DataFrame:
    """Replace ``text`` in rows from ``encode_revisable``, re-encoding only the prefixes that changed."""
    return _revise_encoding(encoded, vocabulary, "text", "last_tokens", new_text)


def _revise_encoding(
    docs: DataFrame,
    vocabulary: Vocabulary,
    old_text: ColumnOrName,
    table: ColumnOrName,
    new_text: ColumnOrName,
) -> DataFrame:
    def make_reviser() -> Callable[[dict], tuple[bytes, bytes]]:
        encoder = PrefixEncoder(vocabulary)
        return lambda revision: encoder.revise(**revision)

    revision = F.struct(
        F.coalesce(old_text, F.lit("")).alias("old"),
        as_column(table).alias("table"),
        F.coalesce(new_text, F.lit("")).alias("new"),
    )
    result = apply_scalar_udf(
        revision, make_reviser, "token_ids binary, last_tokens binary"
    )
    columns = {
        "token_ids": result["token_ids"],
        "last_tokens": result["last_tokens"],
        "text": as_column(new_text),
    }
    return _with_token_count(docs.withColumns(columns))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[bytes | None], bytes | None]:
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )

    def decode_ids(token_ids: bytes | None) -> bytes | None:
        if not token_ids:
            return token_ids
        decoded_tokens = tokens.take(np.frombuffer(token_ids, ID_TYPE))
        if decoded_tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return decoded_tokens.buffers()[2][
            : decoded_tokens.total_values_length
        ].to_pybytes()

    return decode_ids


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    )


def _pack_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


class Merge(NamedTuple):
    """One BPE merge step in building a token: its rank, and the first and last parts before the merge."""

    rank: float
    first_part: bytes
    last_part: bytes


class PrefixEncoder:
    """Per-task BPE encoder that caches encoded pieces, prefix tables, merge sequences and token pair validity."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._pattern = regex.compile(vocabulary.pattern)
        self._merges = BoundedCache(self._merges_of, MAX_CACHE_ENTRIES // 8)
        self._is_valid = BoundedCache(self._survives_merging, MAX_CACHE_ENTRIES)
        self._head_tables = BoundedCache(
            lambda prefix: self.extend(prefix, []), MAX_CACHE_ENTRIES // 2
        )
        self._piece_ids = BoundedCache(self._encode_piece, MAX_CACHE_ENTRIES)

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(
                self._piece_ids.__getitem__,
                self._pattern.findall(text, concurrent=False),
            )
        )

    def revise(self, old: str, table: bytes, new: str) -> tuple[bytes, bytes]:
        """Return the token ids and last-token table for ``new``, reusing the ``table`` computed for ``old``."""
        old_pieces, new_pieces = (
            [piece.encode() for piece in self._pattern.findall(text)]
            for text in (old, new)
        )
        old_table = np.frombuffer(table, ID_TYPE).tolist()
        edit_start = _common_prefix_length(old_pieces, new_pieces)
        edit_end = len(new_pieces) - _common_prefix_length(
            old_pieces[edit_start:][::-1], new_pieces[edit_start:][::-1]
        )
        suffix_offset = len(old_table) - sum(map(len, new_pieces))
        token_ids, new_table = [], []
        for i, piece in enumerate(new_pieces):
            start = len(new_table) + (suffix_offset if i >= edit_end else 0)
            reuse_len = len(piece)
            if edit_start <= i < edit_end:
                reuse_len = (
                    _common_prefix_length(piece, old_pieces[edit_start])
                    if i == edit_start < len(old_pieces)
                    else 0
                )
            last_tokens = self.extend(piece, old_table[start : start + reuse_len])
            token_ids += self._read_back(piece, last_tokens)
            new_table += last_tokens
        return _pack_ids(token_ids), _pack_ids(new_table)

    def extend(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """Extend ``last_tokens`` in place with the valid last token of each remaining prefix of ``piece``."""
        get_rank = self._ranks.get
        is_valid = self._is_valid
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token_id = get_rank(piece[start:end])
                if (
                    token_id is not None
                    and is_valid[
                        (last_tokens[start - 1], token_id) if start else (token_id,)
                    ]
                ):
                    last_tokens.append(token_id)
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {piece[end - 1]}")
        return last_tokens

    def _encode_piece(self, match: str) -> bytes:
        piece = match.encode()
        last_tokens = self.extend(piece, self._head_tables[piece[:HEAD_BYTES]].copy())
        return _pack_ids(self._read_back(piece, last_tokens))

    def _read_back(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        token_ids, end = [], len(piece)
        while end:
            token_ids.append(last_tokens[end - 1])
            end -= len(self._tokens[token_ids[-1]])
        return token_ids[::-1]

    def _survives_merging(self, token_ids: tuple[int, ...]) -> bool:
        """Check whether running BPE on the bytes of a token or token pair reproduces those tokens.

        For a pair, the left token must already be valid. Each token follows its own merge sequence unless a merge
        across the token boundary takes priority.
        """
        right_token = self._tokens[token_ids[-1]]
        right_merges = self._merges[right_token]
        is_reachable = right_merges[-1].first_part == right_token
        if len(token_ids) == 1 or not is_reachable:
            return is_reachable
        left_merges = self._merges[self._tokens[token_ids[0]]]
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, left_part), (right_rank, right_part, _) = (
                left_merges[left_step],
                right_merges[right_step],
            )
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_step += 1
            elif left_rank < math.inf:
                left_step += 1
            else:
                return True

    def _merges_of(self, token: bytes) -> list[Merge]:
        """Return a token's merge sequence (lowest rank first, leftmost on ties), ending in an infinite-rank sentinel."""
        parts = [token[i : i + 1] for i in range(len(token))]
        merges = []
        while True:
            ranks = [
                self._ranks.get(pair, math.inf)
                for pair in map(bytes.__add__, parts, parts[1:])
            ]
            rank = min(ranks, default=math.inf)
            merges.append(Merge(rank, parts[0], parts[-1]))
            if rank == math.inf:
                return merges
            i = ranks.index(rank)
            parts[i : i + 2] = [self._tokens[rank]]
