from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roamlake.llm import bit_mixer, context_mixing, unigrams
from tests.llm.corpus import (
    documents,
    folded,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    split_words,
)

TRAINING_ROWS = [
    (doc_id, generate_text(150, doc_id).capitalize()) for doc_id in range(150)
] + make_edge_case_rows()


def reference_unigram_score(text, counts):
    tokens = [*split_words(text), None]
    total = counts.total()
    score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score, rel=1e-9, abs=1e-9),
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(text), None])


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(documents(spark, TRAINING_ROWS))


def bits(model, *texts):
    return model.bits(pa.array(texts)).to_numpy()


@pytest.mark.parametrize(
    "training, common_words", [(TRAINING_ROWS, 10**6), (TRAINING_ROWS, 50), ([], 50)]
)
def test_unigram_scores_match_brute_force(spark, no_broadcasts, training, common_words):
    rows = [
        (1, generate_text(80, "new", "de") + " TH"),
        (2, "x" * 100),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, *unigrams.RESULT_COLUMNS)
    scored_df = unigrams.unigram_scores(
        docs_df.withColumn("copy", docs_df.text),
        documents(spark, training),
        common_words,
    )
    actual = check_and_collect(scored_df, "copy", *unigrams.RESULT_COLUMNS)
    counts = count_tokens(row[1] for row in training)
    assert len(actual) == len(rows)
    for text, *results in actual:
        assert tuple(results) == reference_unigram_score(text, counts)


def test_bit_counts_match_brute_force(spark):
    rows = [
        (1, "Abracadabra é"),
        (1, "Abracadabra é"),
        (2, None),
        (3, generate_text(30, "bits")),
    ]
    expected = np.zeros((bit_mixer.TABLE_OFFSETS[-1], 2), np.int16)
    for _, text in rows:
        data = b"\xff" * 4 + folded(text).encode() + b"\xff"
        for offset in range(4, len(data)):
            for bit_index, bit in enumerate(bit_string := f"{data[offset]:08b}"):
                for order in bit_mixer.ORDERS:
                    context = int.from_bytes(data[offset - order : offset])
                    partial_byte = int("1" + bit_string[:bit_index], 2)
                    expected[
                        bit_mixer.context_slot(order, context, partial_byte), int(bit)
                    ] += 1
    assert np.array_equal(context_mixing.train(documents(spark, rows)).counts, expected)


def test_byte_probabilities_sum_to_one(model):
    for context in (b"ing ", b"\xff" * 4, b"q#z9"):
        lengths = bit_mixer.code_lengths(
            (int.from_bytes(context) << 8) + np.arange(256), *model
        )
        assert (2.0**-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_training_improves_compression_of_unseen_text(model):
    text = generate_text(3_000, "unseen")
    untrained_params = bit_mixer.initial_params()
    [trained_bits], [untrained_bits] = bits(model, text), bits(
        model._replace(cells=untrained_params), text
    )
    # Each word needs 2 bits for its syllable count, plus log2(12) bits per syllable (2.5 syllables on average).
    entropy = 3_000 * (2 + 2.5 * math.log2(12))
    assert (
        trained_bits < 1.05 * entropy < untrained_bits
        and trained_bits < 0.75 * 8 * len(zlib.compress(text.encode(), 9))
    )
    assert all(
        bits(model, text[::-1], generate_text(3_000, "unseen", "fi")[: len(text)])
        > 2 * trained_bits
    )


def test_score_depends_only_on_text(spark, model, monkeypatch):
    result_columns = ("score", "bits_per_byte")
    actual = check_and_collect(
        context_mixing.score(
            documents(spark, make_edge_case_rows(), *result_columns), model
        ),
        "text",
        *result_columns,
    )
    assert len(actual) == len(make_edge_case_rows())
    monkeypatch.setattr(context_mixing, "SLICE_BYTES", 10_000)
    for text, score, bits_per_byte in actual:
        [expected_bits] = bits(model, folded(text))
        assert score < 0 and score == pytest.approx(-expected_bits * math.log10(2))
        assert bits_per_byte == pytest.approx(
            expected_bits / (len(folded(text).encode()) + 1)
        )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = context_mixing.train(empty_df)
    assert bits(model, "abc", "") == pytest.approx([32, 8])
    assert (
        check_and_collect(
            unigrams.unigram_scores(context_mixing.score(empty_df, model), empty_df),
            "score",
            "base_score",
        )
        == []
    )
