from __future__ import annotations

import itertools
import random

import pytest

from roamlake.llm import minhash, near_dedup
from roamlake.llm.minhash import SimilarityConfig
from roamlake.llm.stars import connected_components
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
    split_words,
    generate_words,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def shingle_set(text, size):
    tokens = split_words(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def reference_near_dedup(rows, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text, *_ in rows]
    pairs = itertools.combinations(
        [i for i, shingles in enumerate(shingle_sets) if shingles], 2
    )
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in pairs
    }
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 100 * n >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    for i, component in reachable(range(len(rows)), edges).items():
        min_id = min({rows[member][0] for member in component} - {None}, default=None)
        yield rows[i][0], len(shingle_sets[i]), min_id, rows[i][0] == min_id


def apply_random_edits(tokens, num_edits, rng):
    positions = rng.sample(range(len(tokens)), num_edits)
    return " ".join(
        f"edit{rng.random()}" if i in positions else token
        for i, token in enumerate(tokens)
    )


def make_corpus():
    """Build a corpus with a near-threshold cluster, a chain with disjoint ends, a shared passage and borderline pairs."""
    rng = random.Random(5)
    base_words = generate_words(110, "base")
    chain_words = generate_words(400, "ribbon")
    texts = [apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(rng.randint(3, 25), i, 'de')}"
        for i in range(80)
    ]
    texts += [
        generate_text(count, seed)
        for seed, counts in (("on", (102, 87)), ("under", (102, 86)))
        for count in counts
    ]
    texts += [
        "Two words",
        "two\tWORDS",
        "words two",
        "two",
        "la la la la",
        "la la la",
        "É",
        "é",
    ]
    texts += [generate_text(50, "copy")] * 40
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, "two words")]


@pytest.fixture
def checked_pairs(monkeypatch):
    """Record the number of candidate pairs submitted for verification at each step."""
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    return pair_counts


def test_matches_all_pairs_comparison(spark, no_broadcasts, checked_pairs):
    rows = make_corpus()
    similarity = SimilarityConfig(3, 85)
    groups_df = near_dedup.near_duplicate_groups(
        documents(spark, rows, *RESULT_COLUMNS), similarity
    )
    assert_same_rows(
        check_and_collect(groups_df, "doc_id", *RESULT_COLUMNS),
        reference_near_dedup(rows, similarity),
    )
    assert all(checked_pairs)


def test_deduplicates_large_cluster_without_enumerating_all_pairs(spark, checked_pairs):
    rng = random.Random(6)
    base_words = generate_words(200, "base")
    cluster_rows = [
        (doc_id, apply_random_edits(base_words, 1, rng))
        for doc_id in range(1_000, 2_000)
    ]
    dissimilar_rows = [
        (doc_id, apply_random_edits(base_words, 14, rng)) for doc_id in range(100)
    ]
    docs_df = documents(
        spark, cluster_rows * 2 + dissimilar_rows + make_edge_case_rows(), "kept"
    )
    deduplicated = check_and_collect(
        near_dedup.drop_near_duplicates(docs_df), "doc_id", "text"
    )
    assert_same_rows(
        deduplicated,
        {
            cluster_rows[0],
            *dissimilar_rows,
            *[row[:2] for row in make_edge_case_rows()],
        },
    )
    assert sum(checked_pairs) < 5 * len(cluster_rows)


def test_empty_table(spark):
    assert (
        check_and_collect(
            near_dedup.near_duplicate_groups(documents(spark, [])), *RESULT_COLUMNS
        )
        == []
    )


def test_connected_components_are_labelled_by_min_node(spark):
    rng = random.Random(7)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(path),
        *[(999, leaf) for leaf in range(500, 700)],
        (300, 300),
        (999, 500),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    components = reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    ).collect()
    assert_same_rows(
        map(tuple, actual),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_signatures_estimate_jaccard_similarity():
    def compute_signature(num_words, seed):
        return minhash.signature(
            minhash.shingle_hashes(generate_text(num_words, seed).encode(), 5)
        )

    match_counts = [
        (compute_signature(504, seed) == compute_signature(404, seed)).sum()
        for seed in range(100)
    ]
    assert sum(match_counts) / 100 / minhash.NUM_HASHES == pytest.approx(0.8, abs=0.015)
    assert (
        min(match_counts) > SimilarityConfig().least_agreement > minhash.NUM_HASHES / 2
    )
    assert (
        SimilarityConfig().band_rows,
        SimilarityConfig(3, 85).band_rows,
        SimilarityConfig(3, 100).band_rows,
    ) == (4, 5, 128)
