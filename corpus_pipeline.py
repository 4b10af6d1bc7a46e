"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns, including extra ones.
Every stage handles null and duplicate ids, texts of any length and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm import bpe, language, line_dedup, mixing, near_dedup
from roamlake.llm.columns import text_or_empty
from roamlake.llm.documents import read_documents, tokenizer_file
from roamlake.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS
from roamlake.scratch import new_scratch_path, scratch_scope

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot confidently identify.

    Texts that are null or have no letters are dropped. Rows with a null ``lang`` are excluded from training but are
    still classified.
    """
    return language.drop_unidentified(docs, language.train(docs), MIN_LANGUAGE_SCORE)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping them only in the last, and recompute ``n_chars``.

    No row is dropped, even if all its lines are removed. Null text stays null.
    """
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates (80% overlap of five-word shingles).

    Null and blank texts never match and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, so word counts per source follow the weights 5, 2, 1, 5, ... in name order.

    Copies keep their ``doc_id``. A null source sorts last, and null text counts as zero words.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip`` is true if the ids decode back to the text.

    Null text yields no tokens. Input columns with these names are overwritten, and one named ``decoded`` is dropped.
    """
    vocabulary = bpe.read_vocabulary(tokenizer_file(BYTE_VOCABULARY))
    encoded = bpe.encode_and_decode(docs, vocabulary)
    return encoded.withColumn(
        "round_trip", F.col("decoded") == text_or_empty().cast("binary")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
