from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roamlake.scratch import materialize
from tests.llm.corpus import (
    CLASH_SENTINEL,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
    table,
)
from tests.llm.test_bpe import reference_token_ids

FOOTER = generate_text(15, "footer")
CLEAN_DOCS = [
    (n, generate_text(60, n, lang), lang, "abc"[n % 3])
    for n, lang in enumerate(sorted([*SYLLABLES] * 50))
]
DOCS_WITH_FOOTER = [
    (n, f"{generate_text(60, n)}\n{FOOTER}", "en", "a") for n in range(200, 205)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1] + " ende", "de", "b"),
    (301, generate_text(60, 200), "en", "c"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (400, "12345 !!!", "en", "a"),
    (401, "Всё это кириллица", None, "a"),
]
OPERATOR_RESULT_COLUMNS = ("score", "n_lines", "kept", "size", "copies")


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rows = (
        CLEAN_DOCS
        + DOCS_WITH_FOOTER
        + DUPLICATE_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + make_edge_case_rows()
    )
    stage_dfs = {"input": documents(spark, rows, "n_chars", *OPERATOR_RESULT_COLUMNS)}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = materialize(
            stage(spark, next(reversed(stage_dfs.values())), "unused")
        )
    return stage_dfs


def ids(df):
    return Counter(doc_id for (doc_id,) in check_and_collect(df, "doc_id"))


def test_stages_preserve_input_columns(stages):
    for df in list(stages.values())[:-1]:
        assert df.columns == stages["input"].columns
        assert set(check_and_collect(df, *OPERATOR_RESULT_COLUMNS)) == {
            (CLASH_SENTINEL,) * len(OPERATOR_RESULT_COLUMNS)
        }


def test_language_id_drops_unknown_languages_and_keeps_clean_documents(stages):
    retained_ids = ids(stages["language_id"])
    assert retained_ids.keys() >= {
        row[0] for row in CLEAN_DOCS + DOCS_WITH_FOOTER + DUPLICATE_DOCS
    } | {903, 904, 905, None}
    assert not retained_ids.keys() & {400, 401, 900, 901, 902}


def test_line_dedup_keeps_one_copy_of_footer(stages):
    rows = check_and_collect(stages["line_dedup"], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in rows if FOOTER in text] == [204]
    assert ids(stages["line_dedup"]) == ids(stages["language_id"]) and all(
        len(text) == n_chars for _, text, n_chars in rows
    )


def test_near_dedup_drops_duplicates_including_one_exposed_by_footer_removal(stages):
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == Counter(
        [300, 301, 904]
    )


def test_source_mix_upsamples_and_downsamples_documents(stages):
    before = ids(stages["near_dedup"])
    after = ids(stages["source_mix"])
    assert (
        after.keys() < before.keys()
        and 1 < max(after[row[0]] for row in CLEAN_DOCS) <= 3
    )


def test_every_mixed_row_is_encoded(stages):
    expected = [
        (doc_id, reference_token_ids(text), True)
        for doc_id, text in check_and_collect(stages["source_mix"], "doc_id", "text")
    ]
    assert_same_rows(
        check_and_collect(
            stages["byte_pair_encoding"], "doc_id", "token_ids", "round_trip"
        ),
        expected,
    )


def test_empty_table(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
        == []
    )
