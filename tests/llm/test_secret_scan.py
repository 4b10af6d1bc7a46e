from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roamlake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_candidate_blocks,
    find_secrets,
    build_trigram_index,
)
from roamlake.llm.trigram_queries import MATCH_ALL, trigram_query, trigrams_of
from roamlake.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X7" * 8
FRAGMENTS = [
    *(
        "token",
        "Token",
        "PASSWD",
        "password",
        "api_key",
        "ApiKey",
        "secret",
        "ſecret",
        "to\N{KELVIN SIGN}en",
    ),
    *(" ", " ", "=", "=", ":", " = ", '"', "'", "\n", "😀", "İ", "abcde", "abcdef"),
    *(HEX, HEX[:23], HEX.upper(), ACCESS, ACCESS[:19], ACCESS.lower()),
    *(
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "sk_live_" + "x" * 16,
        "-----BEGIN EC PRIVATE KEY-----",
    ),
    *("eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx", "Authorization: Bearer " + "x" * 16),
]


def reference_secret_spans(text, rules=RULES):
    spans = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            rule.kind,
            match.end(),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def collect_secret_spans(result_df):
    return [
        (doc_id, tuple(tuple(span.values()) for span in spans))
        for doc_id, spans in check_and_collect(result_df, "doc_id", "secrets")
    ]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_matches_full_scan(spark):
    rng = random.Random(3)
    ids = [*range(-300, 300), 7, 7, None, None]
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))))
        for doc_id in ids
    ]
    rows += [
        (800, "token: token : abcdefg"),
        (801, f"{generate_text(30_000, 'long')} token={HEX}"),
        (802, f"{HEX} " * 3_000),
    ]
    rows += make_edge_case_rows()
    actual = collect_secret_spans(find_secrets(documents(spark, rows, "secrets")))
    assert_same_rows(
        actual, [(doc_id, reference_secret_spans(text)) for doc_id, text, *_ in rows]
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert (800, ()) in actual


def test_spans_use_code_point_offsets_and_break_ties_by_rule_order(
    spark, no_broadcasts
):
    actual = collect_secret_spans(
        find_secrets(documents(spark, [(1, f'😀 Token = "{HEX}" {ACCESS}')]))
    )
    assert actual == [(1, (("assign", 2, 43), ("hex", 11, 43), ("access", 45, 65)))]
    tied_spans = collect_secret_spans(
        find_secrets(documents(spark, [(1, f"Authorization: Bearer {HEX}")]))
    )
    assert tied_spans == [(1, (("hex", 22, 54), ("bearer", 22, 54)))]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    docs_df = documents(
        spark, [(1, "password = abcde; API_KEY': 'abcdef' token=123456")]
    )
    assert collect_secret_spans(find_secrets(docs_df)) == [
        (1, (("assign", 18, 35), ("assign", 37, 49)))
    ]


def test_materialized_index_prunes_candidates_for_new_rule(spark):
    docs_df = documents(
        spark,
        [
            (0, "pin 1234"),
            (1, "nothing"),
            (2, "PIN none"),
            (64, "spin"),
            (129, "code 4321"),
        ],
    )
    rule = Rule("pin", r"(?:pin|code) (\d{4})", 1)
    index_df = materialize(build_trigram_index(docs_df))
    assert sorted(
        find_candidate_blocks(index_df, [trigram_query(rule.pattern)]).collect()
    ) == [(0, [0b101]), (2, [0b10])]
    actual = [
        row
        for row in collect_secret_spans(find_secrets(docs_df, [rule], index_df))
        if row[1]
    ]
    assert_same_rows(actual, [(0, (("pin", 4, 8),)), (129, (("pin", 5, 9),))])


def test_empty_table(spark):
    assert (
        collect_secret_spans(find_secrets(documents(spark, [])))
        == collect_secret_spans(find_secrets(documents(spark, []), RULES[2:3]))
        == []
    )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assign_query, access_query, _ = (trigram_query(rule.pattern) for rule in BASE_RULES)
    assert trigrams_of(access_query) == {"aki", "kia"}
    assert (
        matches_query(assign_query, "APIKEY")
        and matches_query(assign_query, "api_key")
        and not matches_query(assign_query, "toke secre api key")
    )
    assert (
        trigram_query(r"\p{Alpha}abc")
        == trigram_query("abc|d")
        == trigram_query("(abc)*")
        == MATCH_ALL
    )


ATOMS = st.sampled_from(
    ["a", "B", "abc", "é", "[ab]", "[a-c]", "[^a]", "[a-z]", ".", r"\d"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda choices: f"({'|'.join(choices)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4,5}?"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
