"""Scan documents for credentials using a trigram index.

Each rule's regex is compiled into a Boolean trigram query. The query is evaluated against bitmap postings, and the
regex runs only on the resulting candidates. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.columns import let, prefix_sums, text_or_empty
from roamlake.llm.documents import broadcast_if_small, look_up
from roamlake.llm.trigram_queries import MATCH_ALL, Query, trigram_query, trigrams_of
from roamlake.scratch import materialize


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture group ``group``, which must end where the match ends. Secrets shorter than ``min_chars`` are
    ignored. The reported span covers the secret, or the full match if ``whole_match`` is set. The pattern must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?i)authorization:\x20*bearer\x20+([A-Za-z0-9+/_.~=-]+)", 1, 16),
)
RULES = BASE_RULES + FORMAT_RULES
# A posting covers 2 ** BLOCK_BITS consecutive ids, one per bit of a bigint.
BLOCK_BITS = 6


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with a document bitmap (``holders``) per hashed byte ``trigram`` and ``block`` of ids.

    Store it sorted by trigram to try new rules without re-extracting trigrams. If it is used without being stored, the
    lookup filter is pushed below the shuffle and only the required postings are built.
    """
    lowercased = docs.select(
        _posting_slot().alias("slot"),
        F.lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    trigram = F.hash(F.substring("bytes", F.col("start"), 3))
    return (
        lowercased.select("slot", "bytes", F.explode(starts).alias("start"))
        .select("slot", trigram.alias("trigram"))
        .groupBy("trigram", F.shiftright("slot", BLOCK_BITS).alias("block"))
        .agg(F.bit_or(_slot_bitmask(F.col("slot"))).alias("holders"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the blocks that match any query, with ``bitmaps`` of the matching documents for each query."""

    def hash_trigram(trigram: str) -> Column:
        return F.hash(F.lit(trigram.encode()))

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return F.bit_or(
                F.when(
                    F.col("trigram") == hash_trigram(query), F.col("holders")
                ).otherwise(0)
            )
        combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
        return functools.reduce(combine, map(evaluate_query, query.terms))

    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    return (
        index.filter(F.col("trigram").isin(*map(hash_trigram, query_trigrams)))
        .groupBy("block")
        .agg(F.array(*map(evaluate_query, queries)).alias("bitmaps"))
        .filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs sorted by start and then by rule order.

    Offsets are zero-based code point positions, and the end is exclusive. Each rule yields its leftmost non-overlapping
    matches; matches from different rules may overlap. ``index`` is an optional stored result of ``build_trigram_index``
    for these documents.

    Null or empty text has no secrets, and long text is scanned in full. Each row is evaluated on its own text, even
    with a null or duplicate id. Empty input gives empty output. Other columns pass through unless named ``secrets``.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    if not queries:
        return docs.withColumn("secrets", _secret_spans(rules, {}))
    blocks = materialize(
        find_candidate_blocks(
            build_trigram_index(docs) if index is None else index,
            list(queries.values()),
        )
    )

    def scan_candidates(block: Column) -> dict[str, Column]:
        prefilters = {
            rule: block["bitmaps"][i].bitwiseAND(_slot_bitmask(_posting_slot())) != 0
            for i, rule in enumerate(queries)
        }
        return {"secrets": _secret_spans(rules, prefilters)}

    return look_up(
        docs,
        F.shiftright(_posting_slot(), BLOCK_BITS),
        broadcast_if_small(blocks, 8 * len(queries)),
        scan_candidates,
    )


def _posting_slot() -> Column:
    """Return the row's slot in the postings. Slot collisions add candidates to scan but do not affect the results."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


def _slot_bitmask(slot: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        slot.bitwiseAND(2**BLOCK_BITS - 1).cast("int"),
    )


def _secret_spans(rules: Sequence[Rule], prefilters: dict[Rule, Column]) -> Column:
    """Return the sorted spans for all rules. A rule with a prefilter runs only on rows that pass it."""
    spans_per_rule = [
        F.when(prefilters.get(rule, F.lit(True)), _spans(rule, i))
        for i, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*spans_per_rule))))
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _spans(rule: Rule, rule_index: int) -> Column:
    """Return the rule's spans, or null if nothing matches. End offsets are prefix sums of the gap and match lengths."""
    text = text_or_empty()
    pattern = F.lit(rule.pattern)

    def get_span_length(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_chars,
            F.length(match if rule.whole_match else secret),
        )

    def build_span(length: Column, end: Column) -> Column:
        start = (end - length).alias("start")
        span = F.struct(
            start,
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
        )
        return F.when(length.isNotNull(), span)

    def locate_matches(matches: Column) -> Column:
        offset_deltas = F.zip_with(
            F.split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        lengths = F.zip_with(matches, secrets, get_span_length)
        return F.when(
            F.size(matches) > 0,
            F.array_compact(
                F.zip_with(lengths, prefix_sums(offset_deltas), build_span)
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
