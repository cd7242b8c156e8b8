"""Text quality classifier trained with positive-unlabelled (PU) learning, so no negative examples are needed."""

from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    run_start_mask,
    splitmix64_finalise,
    lengths_to_offsets,
    sigmoid,
)
from claimlake.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    to_keyed_documents,
    map_blocks,
)
from claimlake.llm.pu_learning import estimate_prior, fit_non_negative, score_bins
from claimlake.llm.texts import Texts, Words
from claimlake.llm.training import sample_ids, with_scores, with_texts
from claimlake.sources.scratch import ScratchTables

# Each feature is a fraction of the text's words, so values are comparable across text lengths.
FEATURE_NAMES = (
    "short_words",
    "long_words",
    "words_ending_in_a_capital",
    "words_ending_in_a_digit",
    "words_ending_in_a_stop",
    "words_ending_in_a_symbol",
    "words_ending_in_two_symbols",
    "words_starting_with_a_symbol",
    "words_said_twice",
    "words_ending_a_repeated_triple",
)

_PUNCTUATION_MARKS = b".,;:?"
_SYMBOLS = bytes(set(punctuation.encode()) - set(_PUNCTUATION_MARKS))


@dataclass(frozen=True)
class QualityModel:
    """Linear model on standardised `FEATURE_NAMES`, with the estimated fraction of high-quality documents as ``prior``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each full text is high quality, or 0 if it has no words."""
        words = texts.words(WHITE_SPACE)
        return sigmoid(
            _standardise_with_bias(
                extract_word_features(words), self.centre, self.scale
            )
            @ self.weights
        ) * (words.counts > 0)


def fit_quality(
    docs: DataFrame, trusted_ids: DataFrame, *, max_rows: int = 20_000
) -> QualityModel:
    """Fit a model on up to ``max_rows`` positives from ``trusted_ids`` and up to ``max_rows`` unlabelled ``docs``.

    Only the sampled documents' features are collected to the driver. Feature scales and the class prior are aggregated
    over all documents. If there are no trusted documents, the model scores every text that has words as 0.5.
    """
    positive_ids = sample_ids(
        trusted_ids.select("doc_id").distinct(), max_rows
    ).withColumn("trusted", F.lit(True))
    unlabelled_ids = (
        sample_ids(docs.select("doc_id"), max_rows, seed=1)
        .distinct()
        .withColumn("trusted", F.lit(False))
    )
    sample = (
        _extract_features(
            with_texts(positive_ids.union(unlabelled_ids), docs), ["doc_id", "trusted"]
        )
        .toArrow()
        .sort_by("doc_id")
    )
    raw_features = _to_feature_matrix(sample)
    is_trusted = sample["trusted"].to_numpy()
    if not is_trusted.any() or is_trusted.all():
        return QualityModel(
            np.zeros(len(FEATURE_NAMES)),
            np.ones(len(FEATURE_NAMES)),
            np.zeros(len(FEATURE_NAMES) + 1),
            prior=0.5,
        )

    with ScratchTables() as scratch:
        corpus = scratch.add(
            _extract_features(
                to_keyed_documents(docs).drop("row"), DOCUMENT_KEY
            ).distinct()
        )
        # Round so that floating-point summation order across tasks does not affect the result.
        stddevs = corpus.agg(
            *[F.round(F.stddev_pop(name), 9) for name in FEATURE_NAMES]
        ).first()
        centre = raw_features[is_trusted].mean(axis=0)
        scale = np.array(stddevs) + 0.05
        features = _standardise_with_bias(raw_features, centre, scale)
        positive = features[is_trusted]
        unlabelled = features[~is_trusted]
        sampled_ids = sample["doc_id"].to_numpy()[~is_trusted]
        prior = estimate_prior(
            positive,
            unlabelled,
            partial(_score_histogram, corpus, sampled_ids, centre, scale),
        )
    return QualityModel(
        centre, scale, fit_non_negative(positive, unlabelled, prior), prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when the score is at least ``threshold``.

    Each score depends only on the row's full, untruncated text, so duplicate rows and ids have no effect. Other
    columns pass through. Null, empty and blank texts score 0.
    """
    return with_scores(docs, model.probabilities, threshold)


def extract_word_features(words: Words) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `FEATURE_NAMES`."""
    ends = words.starts + words.lengths
    first_bytes, last_bytes, penultimate_bytes = (
        words.data[idx]
        for idx in (words.starts, ends - 1, np.maximum(ends - 2, words.starts))
    )
    # Salt the hashes with the row index so that words in different texts do not count as duplicates.
    hashes = splitmix64_finalise(
        words.hashes() + splitmix64_finalise(words.rows.astype(np.uint64) + 1)
    )
    trigram_hashes = (
        splitmix64_finalise(
            splitmix64_finalise(np.roll(hashes, 2)) + np.roll(hashes, 1)
        )
        + hashes
    )
    order = np.argsort(trigram_hashes)
    is_repeated_trigram = np.empty(len(order), bool)
    is_repeated_trigram[order] = ~run_start_mask(trigram_hashes[order])

    def in_byte_class(values: np.ndarray, byte_class: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_class))[values]

    flags = [
        words.lengths <= 3,
        words.lengths > 20,
        in_byte_class(last_bytes, ascii_uppercase.encode()),
        in_byte_class(last_bytes, digits.encode()),
        in_byte_class(last_bytes, _PUNCTUATION_MARKS),
        in_byte_class(last_bytes, _SYMBOLS),
        in_byte_class(last_bytes, _SYMBOLS)
        & in_byte_class(penultimate_bytes, _SYMBOLS),
        in_byte_class(first_bytes, _SYMBOLS),
        ~run_start_mask(hashes),
        is_repeated_trigram,
    ]
    counts = np.column_stack(
        [np.diff(lengths_to_offsets(flag)[words.offsets]) for flag in flags]
    )
    # Smooth the denominator with a pseudocount to avoid extreme ratios for very short texts.
    return counts / (words.counts[:, None] + 3)


def _extract_features(docs: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return ``passthrough_cols`` and the `FEATURE_NAMES` columns for each document."""

    def compute_features(block: pa.RecordBatch) -> list:
        return list(extract_word_features(Texts.of(block["text"]).words(WHITE_SPACE)).T)

    return map_blocks(
        docs,
        compute_features,
        ", ".join(f"{name} double" for name in FEATURE_NAMES),
        keep=passthrough_cols,
    )


def _score_histogram(
    corpus: DataFrame,
    sampled: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
    models: np.ndarray,
    edges: np.ndarray,
) -> np.ndarray:
    """Count all documents per `score_bins` bin. Documents whose ids are in ``sampled`` are scored out of fold."""

    def bin_partition(batches):
        sample_index = pd.Index(sampled)
        for batch in batches:
            sample_positions = sample_index.get_indexer(batch["doc"].to_numpy())
            folds = (
                np.where(
                    sample_positions >= 0, sample_positions, batch["variant"].to_numpy()
                )
                % 2
            )
            bins = score_bins(
                _standardise_with_bias(_to_feature_matrix(batch), centre, scale),
                folds,
                models,
                edges,
            )
            yield pa.record_batch([bins], names=["bin"])

    counts = (
        corpus.mapInArrow(bin_partition, "bin bigint").groupBy("bin").count().toArrow()
    )
    return np.bincount(
        counts["bin"].to_numpy(), counts["count"].to_numpy(), len(edges) + 1
    )


def _to_feature_matrix(feature_table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([feature_table[name].to_numpy() for name in FEATURE_NAMES])


def _standardise_with_bias(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.column_stack([(features - centre) / scale, np.ones(len(features))])
