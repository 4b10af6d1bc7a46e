"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained on shards of a bounded sample, with
the optimiser states averaged after each epoch (McDonald, Hall and Mann, 2010). The temperature is calibrated on a
held-out part of the sample. Model size is ``NUM_FEATURES`` times the number of languages, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.batches import map_texts, apply_scalar_udf
from roamlake.llm.ftrl import Ftrl, fit_temperature, softmax
from roamlake.operators.ranking import top_per_group
from roamlake.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHUNK_CHARS = 2**18
EXAMPLES_PER_LANGUAGE = 3_000
NUM_SHARDS = 8
NUM_EPOCHS = 2
CALIBRATION_STRIDE = 5


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def margins(self, text: str) -> np.ndarray:
        features, values = tf_idf(text, self.idf)
        return values @ self.weights[features]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.margins(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text (ties broken by name), and its ``score``.

    Text that is null or contains no letters gets ``und`` with score 0, as does all text if the model is untrained. Only
    ``text`` is read, so document ids may be null or duplicated. Empty input yields empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    predicted = prediction(model)
    return docs.withColumns(
        {"lang_pred": predicted["lang_pred"], "score": predicted["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Filter to rows for which ``identify_language`` predicts a language with a score of at least ``min_score``.

    An untrained model can only detect text with no letters, so it keeps all other rows.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    predicted = prediction(model)
    return docs.filter(
        (predicted["lang_pred"] != UNDETERMINED) & (predicted["score"] >= min_score)
    )


def prediction(model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` predicted from the ``text`` column."""
    return apply_scalar_udf(
        F.col("text"), lambda: model.predict, "lang_pred string, score double"
    )


def train(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Fitting and calibration use a hash-based sample of at most ``examples_per_language`` distinct texts per language,
    with the limit rounded up to a multiple of ``NUM_SHARDS``.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((0, 0)))
    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()))
    examples = materialize(
        _sample_examples(labelled, doc_counts, examples_per_language)
    )
    is_holdout = F.col("place") % CALIBRATION_STRIDE == 0
    state = np.zeros((NUM_FEATURES, 2, len(languages)), np.float32)
    for _ in range(NUM_EPOCHS):
        state = _train_epoch(examples.filter(~is_holdout), idf, learner, state)
    model = LanguageModel(languages, idf, learner.weights(state))
    return model._replace(
        temperature=_calibrate_temperature(examples.filter(is_holdout), model)
    )


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram features of the lowercased text and their counts."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(codes) <= CHUNK_CHARS:
        return np.unique(_hash_chunk_grams(codes), return_counts=True)
    counts = sum(
        np.bincount(_hash_chunk_grams(codes[i:]), minlength=NUM_FEATURES)
        for i in range(0, len(codes), CHUNK_CHARS)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalised TF-IDF vector with log-scaled term frequencies."""
    features, counts = gram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


def _hash_chunk_grams(codes: np.ndarray) -> np.ndarray:
    """Return the feature indices of the n-grams that start within the first ``CHUNK_CHARS`` code points."""
    hashes = np.zeros(min(len(codes), CHUNK_CHARS), np.uint32)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_codes = codes[offset : offset + CHUNK_CHARS]
        hashes = (hashes[: len(next_codes)] ^ next_codes) * HASH_MULTIPLIER
        features.append(hashes >> (32 - FEATURE_BITS))
    return np.concatenate(features)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _inverse_document_frequencies(docs: DataFrame, total: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for texts in batches:
            for text in texts.to_pylist():
                doc_freqs[gram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_texts(docs, count_doc_freqs, "feature bigint, holders bigint")
    summed = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        summed["feature"].to_numpy(), summed["holders"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, doc_counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    """Take a sample stratified by language, with ``label``, ``shard`` and ``place`` (rank within label and shard).

    Rows are filtered by hash first, so only about the requested number are shuffled.
    """
    languages, num_buckets = sorted(doc_counts), 2**40
    thresholds = F.lit(
        [
            min(examples_per_language / doc_counts[language], 1.0) * num_buckets
            for language in languages
        ]
    )
    hashed = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("label"),
        F.pmod(F.xxhash64("text"), F.lit(num_buckets)).alias("lot"),
    )
    sampled = (
        hashed.filter(F.col("lot") < F.get(thresholds, "label"))
        .distinct()
        .withColumn("shard", F.col("lot") % NUM_SHARDS)
    )
    return top_per_group(
        sampled,
        ["label", "shard"],
        ["lot"],
        math.ceil(examples_per_language / NUM_SHARDS),
        "place",
    )


def _train_epoch(
    examples: DataFrame, idf: np.ndarray, learner: Ftrl, start: np.ndarray
) -> np.ndarray:
    """Train each shard from the shared ``start`` state, interleaving languages, and average the updates."""

    def train_shard(shard: pa.Table) -> pa.Table:
        state = start.copy()
        shard = shard.sort_by([("place", "ascending"), ("label", "ascending")])
        for text, label in zip(shard["text"], shard["label"].to_pylist()):
            learner.learn(state, *tf_idf(text.as_py(), idf), label)
        delta = (state - start).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    shards = examples.repartition(NUM_SHARDS, "shard").groupBy("shard")
    deltas = shards.applyInArrow(train_shard, "cell long, change float")
    summed = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    state = start.copy()
    state.flat[summed["cell"].to_numpy()] += summed["change"].to_numpy() / NUM_SHARDS
    return state


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    logits = apply_scalar_udf(F.col("text"), lambda: model.margins, "array<float>")
    holdout = examples.select("label", logits.alias("margins")).toArrow()
    return fit_temperature(
        np.array(holdout["margins"].to_pylist()), holdout["label"].to_numpy()
    )
