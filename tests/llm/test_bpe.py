from __future__ import annotations

import functools
import itertools

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamlake.llm import bpe
from roamlake.llm.documents import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

FRAGMENTS = [
    *"aes1 \n'-.",
    "  ",
    "the",
    "ing",
    "'ll",
    "aaa",
    "é",
    "語",
    "😀",
    "\x1c",
    "\x85",
    "\xa0",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs", "Cn"]),
    max_size=30,
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@functools.cache
def vocabulary(name="byte_bpe_50k"):
    return bpe.read_vocabulary(tokenizer_file(f"{name}.tiktoken"))


@functools.cache
def encoder(name="byte_bpe_50k"):
    return bpe.PrefixEncoder(vocabulary(name))


@functools.cache
def library(name):
    return tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary(name).ranks,
        special_tokens={},
    )


def reference_token_ids(text, name="byte_bpe_50k"):
    return np.array(library(name).encode_ordinary(text or ""), "<u4").tobytes()


def test_round_trip(spark):
    long_pieces = [
        "a" * 20_001,
        generate_text(3_000, "run").replace(" ", ""),
        "-" * 999 + " " * 999 + "0" * 999,
    ]
    rows = [*enumerate(long_pieces), *make_edge_case_rows()]
    result_columns = ("token_ids", "n_tokens", "decoded")
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows, *result_columns), vocabulary()), vocabulary()
    )
    expected = [
        (
            doc_id,
            reference_token_ids(text),
            len(reference_token_ids(text)) // 4,
            (text or "").encode(),
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(check_and_collect(decoded_df, "doc_id", *result_columns), expected)


def test_empty_table_and_null_token_ids(spark):
    assert (
        check_and_collect(bpe.encode(documents(spark, []), vocabulary()), "token_ids")
        == []
    )
    assert bpe.decode(
        spark.createDataFrame([(None,)], "token_ids binary"), vocabulary()
    ).collect() == [(None, None)]


def test_incremental_encoding_handles_append_then_edit(spark):
    rows = [(1, "The understa"), (2, None), (3, "spaces  "), (4, "we'l")]
    encoded_df = bpe.encode_revisable(documents(spark, rows), vocabulary())
    appended_df = bpe.revise(
        encoded_df, F.concat_ws("", "text", F.lit("lnding more")), vocabulary()
    )
    edited_df = bpe.revise(
        appended_df, F.overlay("text", F.lit("é "), 3, 1), vocabulary()
    )
    for text, token_ids in check_and_collect(edited_df, "text", "token_ids"):
        assert (
            text[2] == "é"
            and text.endswith("more")
            and token_ids == reference_token_ids(text)
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_matches_tiktoken(name, text):
    assert encoder(name).encode(text) == reference_token_ids(text, name)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=4), min_size=3, max_size=20, unique=True
    )
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(merged_tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "shuffled", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "\n".join(map("".join, itertools.product("ab", repeat=8)))
    token_ids = bpe.PrefixEncoder(bpe.Vocabulary(ranks)).encode(text)
    assert np.frombuffer(
        token_ids, bpe.ID_TYPE
    ).tolist() == reference_encoder.encode_ordinary(text)


@HYPOTHESIS_SETTINGS
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_encoding_matches_full_encoding(prefix, removed, inserted, suffix):
    old_text = prefix + removed + suffix
    new_text = prefix + inserted + suffix
    _, table = encoder().revise("", b"", old_text)
    assert encoder().revise(old_text, table, new_text) == (
        reference_token_ids(new_text),
        encoder().revise("", b"", new_text)[1],
    )


def test_only_changed_prefixes_are_recomputed(monkeypatch):
    text = f"{generate_text(200, 'head')} middle {generate_text(200, 'tail')}"
    recomputed = []
    original_extend = encoder().extend
    _, table = encoder().revise("", b"", text)

    def spy_extend(piece, last_tokens):
        recomputed.append(piece[len(last_tokens) :])
        return original_extend(piece, last_tokens)

    monkeypatch.setattr(encoder(), "extend", spy_extend)
    encoder().revise(text, table, text + "xy")
    encoder().revise(text, table, text.replace("middle", "midday"))
    assert b"".join(recomputed) == b"xyay"
