from __future__ import annotations

import functools
import operator
import re

import pytest
import xxhash

from roamlake.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
)

UNSPACED_SCRIPT_RANGES = (
    "\N{THAI CHARACTER KO KAI}-\N{LAO DIGIT NINE}\N{CJK RADICAL REPEAT}-龥"
)


def reference_fingerprints(text, gram, window):
    """Compute winnowing fingerprints by brute force, hashing each n-gram from scratch and scanning each window."""
    words = re.findall(
        rf"[^\x00-\x20{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]",
        (text or "").lower(),
    )
    tokens = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]

    def hash_ngram(start):
        rotated = [
            (token << (gram - 1 - i)) % (2**64 - 1)
            for i, token in enumerate(tokens[start : start + gram])
        ]
        return (functools.reduce(operator.xor, rotated) + 2**63) % 2**64 - 2**63

    if not tokens:
        return []
    hashes = [hash_ngram(start) for start in range(max(len(tokens) - gram, 0) + 1)]
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    ]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [
        {"position": position, "hash": hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (20, 3)])
def test_fingerprints_match_brute_force(spark, gram, window):
    rows = [
        (word_count, generate_text(word_count, word_count))
        for word_count in range(1, 60)
    ]
    rows += [(70, "tie " * 40), (71, "a B " * 30), *make_edge_case_rows()]
    actual = check_and_collect(
        with_fingerprints(documents(spark, rows, "fingerprint"), gram, window),
        "text",
        "fingerprint",
    )
    assert len(actual) == len(rows)
    for text, fingerprints in actual:
        assert fingerprints == reference_fingerprints(text, gram, window)


def test_shared_twelve_word_passage_is_always_detected_at_correct_offset(spark):
    def make_pair(seed, shared_words):
        passage = generate_text(shared_words, ("passage", seed))
        return (
            shared_words,
            f"{generate_text(9, seed, 'de')} {passage} ende",
            f"{generate_text(20, seed, 'fi')} {passage.upper()} loppu",
        )

    pairs_df = spark.createDataFrame(
        [
            make_pair(seed, shared_words)
            for seed in range(100)
            for shared_words in (4, 12)
        ],
        ["n", "a", "b"],
    )
    for shared_words, left_fingerprints, right_fingerprints in pairs_df.select(
        "n", fingerprint("a"), fingerprint("b")
    ).collect():
        offsets = {
            right.position - left.position
            for left in left_fingerprints
            for right in right_fingerprints
            if left.hash == right.hash
        }
        assert offsets == ({11} if shared_words == 12 else set())


def test_jaccard_similarity_and_fingerprint_format(spark):
    text = generate_text(600, "text")
    other_texts = [
        text.replace(" ", "\n "),
        f"{generate_text(450, 'text')} {generate_text(150, 'end')}",
        generate_text(600, "other"),
        None,
    ]
    pairs_df = spark.createDataFrame(
        [(text, other) for other in other_texts] + [("", None)], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarities, formatted = zip(
        *fingerprints_df.select(
            jaccard_similarity("a", "b"), format_fingerprint("b")
        ).collect()
    )
    assert similarities == (1, pytest.approx(0.6, abs=0.07), 0, 0, 1)
    assert (
        re.fullmatch(r"\d+:[0-9A-F]+(,\d+:[0-9A-F]+)+", formatted[0])
        and formatted[-1] == ""
    )


def test_empty_table(spark):
    assert (
        check_and_collect(with_fingerprints(documents(spark, [])), "fingerprint") == []
    )
