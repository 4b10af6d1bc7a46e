from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from roamlake.llm.mixing import cyclic_weights, mix, with_copy_counts
from tests.llm.corpus import (
    CLASH_SENTINEL,
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
    split_words,
)

RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def make_corpus():
    rng = random.Random(2)
    sources = rng.choices(
        ["a", "b", "B", "src10", "src2", "😀", "～", None],
        [40, 5, 1, 10, 2, 20, 9, 6],
        k=600,
    )
    rows = [
        (doc_id, generate_text(rng.randint(1, 60), doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, *make_edge_case_rows(), (700, " ", "en", "without words")]


def reference_source_targets(sizes, weights):
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: Fraction(remaining_words * weights[source], uncapped_weight)
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sampled_source_sizes_approximate_targets(spark):
    rows = make_corpus()
    docs_df = documents(spark, rows, *RESULT_COLUMNS)
    actual = check_and_collect(
        with_copy_counts(docs_df, cyclic_weights(docs_df, (5, 2, 1))),
        "doc_id",
        "text",
        "source",
        *RESULT_COLUMNS,
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (doc_id, text, source, len(split_words(text)))
            for doc_id, text, _, source in rows
        ],
    )
    sizes = Counter()
    for _, _, source, size, *_ in actual:
        sizes[source] += size
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_source_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        1
        < sum(targets[source] == 3 * sizes[source] for source in sorted_sources)
        < len(sorted_sources)
    )
    for source, target in targets.items():
        size, source_size, actual_target, copies = zip(
            *[row[3:] for row in actual if row[2] == source]
        )
        assert set(source_size) == {sizes[source]} and list(set(actual_target)) == [
            pytest.approx(float(target))
        ]
        assert abs(
            sum(num_words * num_copies for num_words, num_copies in zip(size, copies))
            - target
        ) <= max(*size, 80)
        assert all(
            abs(num_copies - target / (sizes[source] or 1)) < 1 for num_copies in copies
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = documents(spark, make_corpus(), "copies")
    weights_df = spark.createDataFrame(
        [("a", 1), ("src10", 1), ("b", 0), (None, 3)], "source string, weight int"
    )
    copy_counts = check_and_collect(
        with_copy_counts(docs_df, weights_df), "doc_id", "text", "source", "copies"
    )
    assert {source for *_, source, copies in copy_counts if copies} == {
        "a",
        "src10",
        None,
    }
    reseeded_copy_counts = check_and_collect(
        with_copy_counts(docs_df, weights_df, seed=1),
        "doc_id",
        "text",
        "source",
        "copies",
    )
    assert Counter(reseeded_copy_counts) != Counter(copy_counts)
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    mixed_df = mix(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (*row, CLASH_SENTINEL) for *row, copies in copy_counts for _ in range(copies)
    ]
    assert_same_rows(
        check_and_collect(mixed_df, "doc_id", "text", "source", "copies"), expected
    )


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(0, 0, 0.0, 0)])])
def test_corpus_with_no_words(spark, rows, expected):
    docs_df = documents(spark, rows)
    assert (
        check_and_collect(
            with_copy_counts(docs_df, cyclic_weights(docs_df, (1,))), *RESULT_COLUMNS
        )
        == expected
    )
