"""Check the built-in reports on the sample corpus against their SQL definitions or Python reference implementations."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from roamlake.llm import queries
from roamlake.llm.definitions import get_report_sql
from roamlake.llm.secret_scan import BASE_RULES
from tests.compare import assert_same_table
from tests.llm.corpus import get_sample_dir, read_sample_rows
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_scoring import reference_unigram_score, count_tokens
from tests.llm.test_secret_scan import reference_secret_spans
from tests.llm.test_token_counts import reference_token_count


def join_documents_to_report(query, spark):
    """Pair each sample document with its report row, omitting doc_id from that row."""
    report = query(spark, get_sample_dir()).collect()
    results_by_id = {doc_id: tuple(values) for doc_id, *values in report}
    assert len(report) == len(read_sample_rows())
    return [(doc, results_by_id[doc["doc_id"]]) for doc in read_sample_rows()]


def assign_fold(doc, num_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize("name", ["shared_lines", "exact_copies", "near_copies"])
def test_report_matches_sql_definition(spark, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(get_report_sql(name)).to_arrow_table()
        assert_same_table(getattr(queries, name)(spark, get_sample_dir()), expected)


def test_secret_spans(spark):
    for doc, row in join_documents_to_report(queries.secret_spans, spark):
        spans = reference_secret_spans(doc["text"], BASE_RULES)
        counts = [sum(kind == rule.kind for kind, _, _ in spans) for rule in BASE_RULES]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_byte_pair_round_trip(spark):
    for doc, row in join_documents_to_report(queries.byte_pair_round_trip, spark):
        token_ids = reference_token_ids(doc["text"])
        assert row == (
            len(token_ids) // 4,
            sha256(token_ids).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )


def test_token_lengths(spark):
    for doc, row in join_documents_to_report(queries.token_lengths, spark):
        num_tokens = reference_token_count(doc["text"])
        assert row == (len(doc["text"].encode()), num_tokens, num_tokens > 2048)


def test_source_mix_approximately_preserves_corpus_size(spark):
    sizes, _, _, sampled_sizes = np.array(
        [row for _, row in join_documents_to_report(queries.source_mix, spark)]
    ).T
    assert sampled_sizes.sum() == pytest.approx(sizes.sum(), rel=0.05) and set(
        sampled_sizes / sizes
    ) <= {0, 1, 2, 3}


def test_identifies_languages_of_held_out_documents(spark):
    rows = join_documents_to_report(queries.languages, spark)
    assert all(held_out == (assign_fold(doc, 4) == 2) for doc, (held_out, _, _) in rows)
    is_correct, scores = np.array(
        [
            (lang_pred == doc["lang"], score)
            for doc, (held_out, lang_pred, score) in rows
            if held_out
        ]
    ).T
    assert is_correct.mean() >= 0.98 and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.07
    )


def test_model_scores(spark):
    rows = join_documents_to_report(queries.model_scores, spark)
    counts = count_tokens(doc["text"] for doc, _ in rows if assign_fold(doc, 5) != 1)
    for doc, (held_out, *unigram_results, _, _) in rows:
        assert held_out == (assign_fold(doc, 5) == 1) and tuple(
            unigram_results
        ) == reference_unigram_score(doc["text"], counts)
    assert (
        np.median(
            [bits_per_byte for _, (held_out, *_, bits_per_byte) in rows if held_out]
        )
        < 2.5
    )
