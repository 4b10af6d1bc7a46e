from __future__ import annotations

import functools
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from roamlake.llm.documents import tokenizer_file
from roamlake.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

# Synthetic fragments that tokenize differently when split by a chunk boundary.
FRAGMENTS = [
    *(
        " ",
        " ",
        "\n\n",
        " " * 70,
        "it's",
        "'ll",
        "''s",
        "a" * 90,
        "word",
        "12345",
        "!?" * 30,
        "語語",
        "İ",
        "ΟΔΟΣ",
        "😀",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "\x1c", "\x85", "\v"),
    "e" + "\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}" * 25,
    "=\N{COMBINING LONG SOLIDUS OVERLAY}",
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG KIYEOK}",
]


@functools.cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_count(text, name="word_bpe_49k.json"):
    return len(library(name).encode(text or "", add_special_tokens=False))


def make_token_counter(name="word_bpe_49k.json", **chunk_options):
    return TokenCounter(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), **chunk_options
    )


def test_matches_reference_tokenizer(spark):
    rows = [(1, "".join(FRAGMENTS)), (2, "x" * 70_000 + " end"), *make_edge_case_rows()]
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens"), tokenizer_file("word_bpe_49k.json")
    )
    assert_same_rows(
        check_and_collect(counts_df, "doc_id", "n_tokens"),
        [(doc_id, reference_token_count(text)) for doc_id, text, *_ in rows],
    )


def test_empty_table(spark):
    assert (
        check_and_collect(
            count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json")),
            "n_tokens",
        )
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(5, 1), (120, 55), (300, 100), (10**6, 100)]
)
def test_chunking_preserves_token_count(name, chunk_chars, overlap_chars):
    rng = random.Random(4)
    count = make_token_counter(
        name, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    ).count
    for _ in range(120):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 80)))
        assert count(text) == reference_token_count(text, name), text


def test_chunks_grow_only_around_words_longer_than_overlap(monkeypatch):
    counter = make_token_counter(chunk_chars=1_000, overlap_chars=150)
    chunk_lengths = []
    original_encode = counter._encode
    monkeypatch.setattr(
        counter,
        "_encode",
        lambda chunk: chunk_lengths.append(len(chunk)) or original_encode(chunk),
    )
    text = f"{generate_text(3_000, 'before')} {'z' * 1_500} {generate_text(3_000, 'after')}"
    assert counter.count(text) == reference_token_count(text)
    assert (
        1_500 < max(chunk_lengths) < 6_000
        and chunk_lengths[:15] == chunk_lengths[-16:-1] == [1_000] * 15
    )
