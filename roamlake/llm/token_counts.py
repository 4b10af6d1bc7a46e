"""Exact token counts of texts of any length, by overlap resynchronisation.

Encoding takes some hundred bytes of memory per character, so a huge text is encoded in overlapping chunks. Near a cut
a chunk's tokens may be wrong. But pre-tokens are found from left to right and encoded independently, so once two chunks
agree on a boundary between pre-tokens, the later chunk is right from there on. The counts are spliced at such a
boundary; while an overlap has none, it is doubled.
"""

from __future__ import annotations

import bisect
import itertools
import unicodedata
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from roamlake.llm.batches import BoundedCache, apply_scalar_udf
from roamlake.llm.columns import text_or_empty

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MAX_CACHED_WORDS = 500_000
# How far a pre-tokenizer may look beyond a match, besides the length of a special token.
LOOKAHEAD_CHARS = 8
# A tokenizer that gives this the tokens of its single words is taken to ignore white space.
SPACING_PROBE = " a  The\tend .\n\n1 2\r\n's\v\N{COMBINING ACUTE ACCENT}x\f-- 語 語 "


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``: what the ``tokenizers`` JSON file at the path gives for the whole text.

    No special tokens are added and nothing is truncated or padded; a special token's string in a text counts as that
    token. The sizes of chunks and overlaps change only the memory needed. Executors need no access to the file.

    A null or empty text has 0 tokens. Only the text matters, so ids may be null or repeated. An empty table stays
    empty. Other columns pass through, unless named ``n_tokens``.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    counts = apply_scalar_udf(
        text_or_empty(),
        lambda: TokenCounter(definition, chunk_chars, overlap_chars).count,
        "bigint",
    )
    return docs.withColumn("n_tokens", counts)


class Chunk(NamedTuple):
    start: int
    end: int
    encoding: Encoding

    def boundaries(self, low: int, high: int) -> dict[tuple, int]:
        """The boundaries between two pre-tokens that lie wholly in this part of the text, with the tokens before each.

        A boundary is known by the ids and offsets of all tokens of both pre-tokens.
        """
        offsets = self.encoding.offsets
        ids = self.encoding.ids
        words = self.encoding.word_ids
        first = bisect.bisect_left(offsets, low - self.start, key=lambda span: span[0])
        stop = bisect.bisect_right(offsets, high - self.start, key=lambda span: span[1])
        # The outermost pre-tokens may reach beyond the part.
        inner = [
            list(tokens)
            for _, tokens in itertools.groupby(range(first, stop), words.__getitem__)
        ][1:-1]

        def described(tokens: list[int]) -> tuple:
            return tuple(
                (ids[at], self.start + offsets[at][0], self.start + offsets[at][1])
                for at in tokens
            )

        return {
            (described(left), described(right)): right[0]
            for left, right in itertools.pairwise(inner)
        }


class TokenCounter:
    """One task's counter."""

    def __init__(
        self,
        definition: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk_chars = max(chunk_chars, 2 * overlap_chars)
        self._overlap_chars = overlap_chars
        specials = self._tokenizer.get_added_tokens_decoder().values()
        self._margin = LOOKAHEAD_CHARS + max(
            (len(token.content) for token in specials), default=0
        )
        by_word = [
            each for word in SPACING_PROBE.split() for each in self._encode(word).ids
        ]
        self._ignores_spacing = by_word == self._encode(SPACING_PROBE).ids
        self._word_counts = BoundedCache(
            lambda word: len(self._encode(word.decode())), MAX_CACHED_WORDS
        )

    def count(self, text: str) -> int:
        if len(text) <= self._chunk_chars and self._ignores_spacing:
            # A single chunk needs no offsets, so words that were met before are not encoded again.
            return sum(map(self._word_counts.__getitem__, text.encode().split()))
        chunk = self._chunk(text, 0, self._chunk_chars)
        overlap = self._overlap_chars
        surplus = 0
        while chunk.end < len(text):
            start = chunk.end - overlap
            following = self._chunk(
                text, start, start + max(self._chunk_chars, 2 * overlap)
            )
            if splice := self._splice(text, chunk, following):
                ours, theirs = splice
                chunk = following
                overlap = self._overlap_chars
                surplus = surplus + ours - theirs
            else:
                chunk = self._chunk(text, chunk.start, chunk.end + overlap)
                overlap = 2 * overlap
        return surplus + len(chunk.encoding)

    def _splice(
        self, text: str, chunk: Chunk, following: Chunk
    ) -> tuple[int, int] | None:
        """How many tokens each chunk has before a common boundary that neither cut can have affected.

        A cut reaches as far as the combining marks that normalisation would reorder across it, and then a margin.
        """
        low, high = following.start, chunk.end
        while low < high and unicodedata.category(text[low]).startswith("M"):
            low += 1
        while low < high and unicodedata.category(text[high - 1]).startswith("M"):
            high -= 1
        ours, theirs = (
            each.boundaries(low + self._margin, high - self._margin)
            for each in (chunk, following)
        )
        return next(
            (
                (ours[boundary], theirs[boundary])
                for boundary in ours
                if boundary in theirs
            ),
            None,
        )

    def _chunk(self, text: str, start: int, end: int) -> Chunk:
        return Chunk(start, end, self._encode(text[start:end]))

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)
