"""Predefined reports over a folder's ``documents`` table, with one row per document.

Large operator outputs are reported as SHA-256 digests, which can be compared across runs or systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm import (
    bpe,
    context_mixing,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    secret_scan,
    token_counts,
    unigrams,
)
from roamlake.llm.columns import lower_ascii, text_or_empty
from roamlake.llm.documents import in_fold, read_documents, tokenizer_file
from roamlake.llm.minhash import SimilarityConfig

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: counts and a digest for the three base kinds, and spans for all kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of lines dropped for appearing in five or more documents, and a digest of the remaining text."""
    deduplicated = line_dedup.dedup_lines(read_documents(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document, including repeats, for a mix the same size as the corpus."""
    docs = read_documents(spark, folder)
    with_counts = mixing.with_copy_counts(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return with_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies").alias("taken"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and which document is kept."""
    digest = F.sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    groups = exact_dedup.exact_duplicate_groups(
        read_documents(spark, folder).select("doc_id", "text", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return near_dedup.near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.read_vocabulary(tokenizer_file(BYTE_VOCABULARY, tokenizer_folder))
    tokenized = bpe.encode_and_decode(read_documents(spark, folder), vocabulary)
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds a 2,048-token context window."""
    with_counts = token_counts.count_tokens(
        read_documents(spark, folder), tokenizer_file(WORD_TOKENIZER, tokenizer_folder)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(2, 4))
    predictions = language.identify_language(
        docs, language.train(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report log probabilities under unigram and context-mixing models trained without the 20% ``held_out`` split."""
    docs = read_documents(spark, folder).select(
        "doc_id", in_fold(1, 5).alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    scored = unigrams.unigram_scores(
        docs,
        train_docs,
        **context_mixing.score_columns(context_mixing.train(train_docs)),
    )
    return scored.select(
        "doc_id", "held_out", *unigrams.RESULT_COLUMNS, "score", "bits_per_byte"
    )
