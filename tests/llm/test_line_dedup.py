from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roamlake.llm.line_dedup import dedup_batch, dedup_lines, hashed_lines
from roamlake.llm.sorted_runs import LINE_HASH_COLUMNS, LineHashIndex
from tests.llm.corpus import (
    documents,
    folded,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

RESULT_COLUMNS = ("n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize_line(line):
        return folded(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_corpus():
    rng = random.Random(1)
    line_pool = [generate_text(12, seed) for seed in range(60)] + [
        "x" * 39,
        "y" * 40,
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "",
    ]
    formatters = (
        str,
        str.upper,
        " {}\r".format,
        "\v\f{}\t".format,
        "\N{NO-BREAK SPACE}{}".format,
    )

    def sample_text():
        return "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 9))
        )

    ids = [*range(0, 800, 10), 10, 10, 790, None, None]
    edge_cases = [
        (doc_id, "\n".join(["in four documents " * 3] * 2))
        for doc_id in (1, 2, 3, 4, 4)
    ]
    edge_cases += [
        (doc_id, "\n".join(["in five documents " * 3] * 2))
        for doc_id in (None, 5, 205, 405, 605)
    ]
    return (
        [(doc_id, sample_text()) for doc_id in ids] + edge_cases + make_edge_case_rows()
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force(spark, request, batches):
    if batches == 1:
        request.getfixturevalue("no_broadcasts")
    rows = make_corpus()
    actual = check_and_collect(
        dedup_lines(documents(spark, rows, *RESULT_COLUMNS), batches=batches),
        "doc_id",
        "text",
        *RESULT_COLUMNS,
    )
    assert_same_rows(actual, reference_line_dedup(rows))
    assert (5, "", 2, 2) in actual


def test_empty_table(spark):
    assert check_and_collect(dedup_lines(documents(spark, [])), *RESULT_COLUMNS) == []


def test_deduplicates_batches_against_runs_from_earlier_jobs(spark, tmp_path):
    def process_batch(batch_id):
        docs_df = documents(
            spark, [(batch_id, f"line {batch_id - 1}\nline {batch_id}\nline 0")]
        )
        return check_and_collect(
            dedup_batch(
                docs_df,
                LineHashIndex(spark, str(tmp_path), runs_per_level=2),
                batch_id,
                min_chars=1,
            ),
            "text",
        )

    assert process_batch(0) == [("line -1\nline 0\nline 0",)]
    # Simulate the partial output of a job interrupted while writing its sorted run.
    partial_run_dir = tmp_path / "batches-1-1-level-0-buckets-3"
    partial_run_dir.mkdir()
    (partial_run_dir / "part-00000_00000.c000.parquet").write_text("made-up junk")
    assert [process_batch(batch_id) for batch_id in (1, 1, 2)] == [
        [("line 1",)],
        [("line 1",)],
        [("line 2",)],
    ]
    assert [run[:3] for run in LineHashIndex(spark, str(tmp_path)).runs()] == [
        (0, 1, 1),
        (2, 2, 0),
    ]
    assert not spark.catalog.listTables(pattern="line_run*")


def test_merge_does_not_shuffle_existing_run(spark, tmp_path, monkeypatch):
    index = LineHashIndex(spark, str(tmp_path))
    lines_df = hashed_lines(documents(spark, [(1, "a\nb")]), 1)
    index.add(0, lines_df)
    plans = []
    monkeypatch.setattr(
        index,
        "_write",
        lambda run, df: plans.append(df._jdf.queryExecution().simpleString()),
    )
    index.add(1, lines_df.withColumn(LINE_HASH_COLUMNS[0], F.col(LINE_HASH_COLUMNS[1])))
    assert (
        "SortMergeJoin" in plans[0]
        and "LeftAnti" in plans[0]
        and plans[0].count("Exchange") == 1
    )
