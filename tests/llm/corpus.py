"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ung keit ein ch ü ä ß ge ver pf tz".split(),
    "fi": "kaa ssa llä uu yy kk tt inen mme jo va hu".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row doc group digit salt rest count line key lines node other component bucket shingles signature digest slot"
    " block start bytes origin words lot part number word label shard place tally sketch leader col a.b`c"
).split()
CLASH_SENTINEL = "untouched"


def generate_words(count: int, seed: object, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: object, lang: str = "en") -> str:
    return " ".join(generate_words(count, seed, lang))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, duplicate rows, a duplicate ID and extreme IDs."""
    duplicate_row = (904, generate_text(40, "twice"), "en", "b")
    return [
        (900, None, "en", "a"),
        (901, "", "de", "a"),
        (902, " \t\r\n\v\f ", None, "b"),
        (903, "\n".join(generate_text(400, line) for line in range(60)), "en", None),
        duplicate_row,
        duplicate_row,
        (905, generate_text(30, "one of two", "de"), "de", "c"),
        (905, generate_text(35, "two of two", "fi"), "fi", "c"),
        (None, generate_text(25, "no id"), "en", "a"),
        (None, generate_text(45, "no id either"), None, None),
        (None, None, None, None),
        (
            -(2**63),
            "İstanbul ΟΔΟΣ ẞ 😀\x00 漢字かな e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x\x1fy",
            None,
            "é",
        ),
        (2**63 - 1, "Word", None, "Z"),
    ]


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) rows, filling omitted fields with null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *result_columns: str
) -> DataFrame:
    """Build a documents DataFrame with a sentinel column for each name in CLASHING_COLUMNS and `result_columns`."""
    sentinel_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, *result_columns], F.lit(CLASH_SENTINEL)
    )
    return spark.createDataFrame(table(rows)).withColumns(sentinel_columns)


def check_and_collect(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that column names are unique and CLASHING_COLUMNS are unchanged, then return `columns` as row tuples."""
    arrow_table = result_df.toArrow()
    assert len(set(arrow_table.column_names)) == arrow_table.num_columns
    assert all(
        set(arrow_table[name].to_pylist()) <= {CLASH_SENTINEL}
        for name in CLASHING_COLUMNS
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {str(actual - expected)[:600]}, missing: {str(expected - actual)[:600]}"


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", folded(text))


def get_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows() -> list[dict]:
    return pq.read_table(
        os.path.join(get_sample_dir(), "documents.parquet")
    ).to_pylist()
