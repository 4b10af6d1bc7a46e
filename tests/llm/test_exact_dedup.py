from __future__ import annotations

from collections import defaultdict

from roamlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpus import (
    documents,
    folded,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def reference_exact_dedup(rows, key=folded):
    ids_by_key = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_key[key(text)].append(doc_id)
    for group in ids_by_key.values():
        keep_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(group), doc_id == keep_id) for doc_id in group
        )


def test_compares_full_text(spark):
    long_text = generate_text(5_000, "long")
    texts = [
        long_text,
        long_text.upper(),
        long_text + "a",
        long_text + "b",
        long_text + "\x00",
        long_text[:128],
        long_text[:128],
        long_text[:129],
        "É",
        "é",
    ]
    rows = [
        *enumerate(texts),
        *[(100 + n, "A third of all rows") for n in range(300)],
        *make_edge_case_rows(),
        (None, "word"),
    ]
    assert_same_rows(
        check_and_collect(
            exact_duplicate_groups(documents(spark, rows, *RESULT_COLUMNS)),
            "doc_id",
            *RESULT_COLUMNS,
        ),
        reference_exact_dedup(rows),
    )


def test_distinct_groups_sharing_a_doc_id_are_not_merged(spark, no_broadcasts):
    rows = [
        (doc_id, prefix + suffix)
        for prefix in ("aa", "Aa", "😀b")
        for suffix in ("", "x", "y" * 30)
        for doc_id in (1, 2)
    ]
    groups_df = exact_duplicate_groups(
        documents(spark, rows), ignore_case=False, digit_chars=2
    )
    assert_same_rows(
        check_and_collect(groups_df, "doc_id", *RESULT_COLUMNS),
        reference_exact_dedup(rows, key=str),
    )


def test_keeps_one_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (4, "c"),
        (None, "d"),
        (5, None),
        (None, ""),
    ]
    deduplicated = check_and_collect(
        drop_exact_duplicates(documents(spark, rows, "kept")), "doc_id", "text"
    )
    assert_same_rows(
        [(doc_id, folded(text)) for doc_id, text in deduplicated],
        [(2, "a"), (3, "b"), (4, "c"), (None, "d"), (5, "")],
    )


def test_empty_table(spark):
    assert (
        check_and_collect(exact_duplicate_groups(documents(spark, [])), *RESULT_COLUMNS)
        == []
    )
