"""Multi-label toxicity scoring with a classifier chain.

Training uses a bounded sample of the labelled documents. Spark counts words and stems and selects
the terms that are significantly more frequent within a category than outside it. The chain (see
``classifier_chain``) is fitted on term counts and text length, so toxic terms are not diluted in long
texts. Counts are scaled by each term's log odds ratio (Wang and Manning, 2012), so regularization
penalizes weak terms the most. Scoring scans every word of every text and requires no shuffle.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revspine.llm.arrays import (
    rebatch_by_size,
    expand_group_indices,
    get_lengths,
    to_list_array,
)
from revspine.llm.classifier_chain import Features, fit_chain, predict_chain
from revspine.llm.corpus import sanitize_utf8
from revspine.llm.words import HashedWords, split_words
from revspine.workspace import Scratch

_log = logging.getLogger(__name__)

# A text is assigned to a category when its probability exceeds this threshold.
THRESHOLD = 0.5

# Words are runs of letters and digits. Other non-ASCII characters are replaced with spaces first.
_WORD_BYTES = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"

# Stemming lets inflected forms share a feature. Roots vary in length, so use both a short and a long stem.
_STEM_BYTES = 4, 6

# Minimum G statistic for a term to be selected, corresponding to p = 0.001.
_MIN_G_STATISTIC = 10.83

# One occurrence may be noise, but a few are a signal. Higher counts add no information and would penalize long texts.
_MAX_TERM_FREQUENCY = 3

_CHUNK_BYTES = 1 << 20


class ToxicityModel(NamedTuple):
    """Categories in chain order, term hashes (``cues``), log odds ratios (``strengths``) and per-category weights."""

    categories: tuple[str, ...]
    cues: np.ndarray
    strengths: np.ndarray
    chain: list[np.ndarray]

    def probabilities(self, text_column: str = "text") -> Column:
        """Return a struct of per-category probabilities. Null text or text with no words scores 0 in every category."""
        schema = StructType(
            [StructField(category, DoubleType()) for category in self.categories]
        )

        @F.arrow_udf(schema)
        def score(texts: pa.Array) -> pa.Array:
            matches, word_counts = _match_terms(texts, self.cues)
            scores = predict_chain(
                _build_features(matches, word_counts, self.strengths), self.chain
            )
            return pa.StructArray.from_arrays(
                [score * (word_counts > 0) for score in scores], self.categories
            )

        return score(sanitize_utf8(text_column))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    folds: int = 3,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Fit a classifier chain over ``categories``, in order. Each category is a 0/1 column of ``labels_df``.

    Uses up to ``max_examples`` labelled IDs, sampled by hash, and up to ``max_terms`` terms per category.
    Label rows with a null or no matching document are dropped. Identical texts are deduplicated, and
    conflicting labels resolve to 1. With no examples, the chain predicts 0.5, so no text exceeds ``THRESHOLD``.
    """
    label_columns = [f"flag_{index}" for index in range(len(categories))]
    label_aggs = [F.max(label).alias(label) for label in label_columns]
    boolean_labels_df = labels_df.select(
        id_column, *(F.col(name).cast("boolean") for name in categories)
    ).toDF("id", *label_columns)
    sample_df = (
        boolean_labels_df.dropna()
        .groupBy("id")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )

    with Scratch(docs_df.sparkSession, "toxicity") as scratch:
        examples_df = scratch.store(
            texts_df.join(F.broadcast(sample_df), "id").groupBy("text").agg(*label_aggs)
        )
        vocabulary, term_weights = _select_terms(
            examples_df, label_columns, max_terms, scratch
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches, word_counts = _match_terms(batch["text"], vocabulary)
                yield batch.drop_columns("text").append_column(
                    "cues", matches
                ).append_column("words", word_counts)

        hashed_df = examples_df.select(
            F.xxhash64("text").alias("draw"),
            F.array(*label_columns).alias("flags"),
            "text",
        )
        features_df = hashed_df.mapInArrow(
            extract_features,
            "draw long, flags array<boolean>, cues array<int>, words long",
        )
        train_table = features_df.toArrow().sort_by("draw")

    if not len(train_table):
        _log.warning(
            "No labelled document was found, so the toxicity model rejects nothing."
        )
    features = _build_features(
        train_table["cues"].combine_chunks(),
        train_table["words"].to_numpy(),
        term_weights,
    )
    targets = np.array(train_table["flags"].to_pylist(), dtype=float).reshape(
        len(train_table), len(categories)
    )
    chain = fit_chain(
        features, targets, train_table["draw"].to_numpy() % folds, penalty
    )
    return ToxicityModel(tuple(categories), vocabulary, term_weights, chain)


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    categories: Sequence[str],
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose probability exceeds ``threshold`` for any of ``categories``, leaving other rows unchanged.

    Rows are scored on their text alone, so duplicate rows and null IDs get no special handling.
    """
    scores = model.probabilities(text_column)
    return docs_df.filter(
        F.array_max(F.array(*(scores[category] for category in categories)))
        <= threshold
    )


def _select_terms(
    examples_df: DataFrame,
    label_columns: Sequence[str],
    max_terms: int,
    scratch: Scratch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most predictive terms per category and each term's maximum log odds ratio."""

    @F.arrow_udf("array<long>")
    def hash_distinct_terms(texts: pa.Array) -> pa.Array:
        hashes = [
            np.split(words.hashes.view(np.int64), words.bounds[1:-1])
            for words in _tokenize(texts)
        ]
        return pa.array(
            [np.unique(text_hashes) for chunk in hashes for text_hashes in chunk],
            pa.list_(pa.int64()),
        )

    count_aggs = F.count("*").alias("texts"), *(
        F.count_if(label).alias(label) for label in label_columns
    )
    totals = examples_df.agg(*count_aggs).first()
    terms_df = examples_df.select(
        *label_columns, F.explode(hash_distinct_terms("text")).alias("word")
    )
    doc_freq_df = scratch.store(
        terms_df.groupBy("word").agg(*count_aggs).filter(F.col("texts") > 1)
    )

    term_weights: dict[int, float] = {}
    for label in (
        label for label in label_columns if 0 < totals[label] < totals["texts"]
    ):
        scored_df = doc_freq_df.withColumn(
            "evidence",
            _g_statistic(F.col(label), F.col("texts"), totals[label], totals["texts"]),
        )
        top_terms_df = (
            scored_df.filter(F.col("evidence") >= _MIN_G_STATISTIC)
            .orderBy(F.desc("evidence"), "word")
            .limit(max_terms)
        )
        base_rate = totals[label] / totals["texts"]
        for row in top_terms_df.collect():
            # Additive smoothing: add one pseudo-document containing the term, labelled positive at the base rate.
            odds_ratio = (row[label] / base_rate + 1) / (
                (row.texts - row[label]) / (1 - base_rate) + 1
            )
            term_weights[row.word] = max(
                term_weights.get(row.word, 0.0), np.log(odds_ratio)
            )
    vocabulary = sorted(term_weights)
    return np.array(vocabulary, dtype=np.int64).view(np.uint64), np.array(
        [term_weights[term] for term in vocabulary]
    )


def _g_statistic(
    positive_count: Column, doc_count: Column, total_positives: int, total_docs: int
) -> Column:
    """Return a term's G statistic if it at least doubles the odds of a positive label, otherwise null."""

    def cell_contribution(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (doc_count * rate))
        ).otherwise(0.0)

    base_rate = total_positives / total_docs
    doubles_odds = (
        positive_count * (1 - base_rate) >= (doc_count - positive_count) * 2 * base_rate
    )
    return F.when(
        doubles_odds,
        2
        * (
            cell_contribution(positive_count, base_rate)
            + cell_contribution(doc_count - positive_count, 1 - base_rate)
        ),
    )


def _tokenize(texts: pa.Array) -> Iterator[HashedWords]:
    for chunk in rebatch_by_size(
        [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
    ):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunk["text"]), _NON_ASCII_SYMBOL_PATTERN, " "
        )
        yield split_words(normalized, _WORD_BYTES, _STEM_BYTES)


def _match_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's matching ``vocabulary`` indices, repeated by capped term frequency, and its word count."""
    matches = []
    word_counts = [np.zeros(0, dtype=np.int64)]
    for words in _tokenize(texts):
        term_indices = (
            pc.index_in(words.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        # A short word equals its own stem, so avoid counting it twice.
        word_forms = term_indices.reshape(-1, 1 + len(_STEM_BYTES))
        is_match = word_forms >= 0
        is_match[:, 1:] &= word_forms[:, 1:] != word_forms[:, :1]
        match_indices = np.flatnonzero(is_match)
        pairs, term_counts = np.unique(
            (words.bounds.searchsorted(match_indices, "right") - 1) << 32
            | term_indices[match_indices],
            return_counts=True,
        )
        text_indices, term_indices = np.divmod(
            pairs.repeat(np.minimum(term_counts, _MAX_TERM_FREQUENCY)), 2**32
        )
        matches.append(
            to_list_array(
                text_indices.searchsorted(np.arange(len(words.bounds))),
                term_indices.astype(np.int32),
            )
        )
        word_counts.append(np.diff(words.bounds) // word_forms.shape[1])
    return pa.chunked_array(
        matches, pa.list_(pa.int32())
    ).combine_chunks(), np.concatenate(word_counts)


def _build_features(
    matches: pa.ListArray, word_counts: np.ndarray, term_weights: np.ndarray
) -> Features:
    """Build a feature matrix with a weighted count column per term, the scaled log length and an intercept column."""
    row_indices, _ = expand_group_indices(get_lengths(matches))
    term_indices = matches.flatten().to_numpy()
    term_features = Features(
        row_indices,
        term_indices,
        term_weights[term_indices],
        len(matches),
        len(term_weights),
    )
    return term_features.with_column(np.log1p(word_counts) / 10).with_column(
        np.ones(len(matches))
    )
