"""Toxicity scoring with a factorization machine over hashed terms.

A linear model sums independent term weights. A factorization machine also models pairwise interactions, so it can
learn that an insult is toxic when it co-occurs with a mention of a group but harmless with a mention of an object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)
from claimlake.llm.documents import NOT_ALPHANUMERIC, map_blocks
from claimlake.llm.factorization_machine import FactorizationMachine
from claimlake.llm.sparse import ENTRY, SparseRows, SpilledRows
from claimlake.llm.texts import BLOCK_BYTES, Texts, Words
from claimlake.llm.training import sample_ids, with_scores, with_texts
from claimlake.sources.scratch import ScratchTables

# A word's terms are the word itself and its prefixes in this byte-length range, so inflected forms share features.
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_HASH_BITS = 30
# Number of hash buckets shared by terms without a dedicated feature.
_BUCKETS = 2**17
# Cap on a term's count per text during feature selection and scaling, so a repetitive text cannot dominate.
_USES_PER_TEXT = 4
_LEAST_SCALE, _SCALE_PER_NAT = 0.3, 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over scaled counts of ``terms``, of other terms by hash bucket, and of total words."""

    terms: np.ndarray
    scales: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, based on its full content."""
        return sigmoid(
            self.machine.margins(_extract_features(texts, self.terms, self.scales))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_terms: int = 1024,
    rank: int = 8,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_rows`` of the ``labels`` (doc_id, label; one row per document).

    Spark counts every term in the sample and selects up to ``max_terms`` as dedicated features: half by how informative
    they are about the label and half by frequency. The rest are hashed into buckets, so every term contributes both
    individually and through pairwise interactions. A ``rank`` of 0 gives a linear model.

    The sparse features grow with the size of the sampled texts, so the driver spills them to a temporary file (8 bytes
    per entry) and holds only a few megabytes in memory at a time.
    """
    with ScratchTables() as scratch, TemporaryFile() as spill_file:
        sample = scratch.add(
            with_texts(sample_ids(labels.select("doc_id", "label"), max_rows), docs)
        )
        terms, scales = _select_terms(sample, max_terms // 2, scratch)

        # Buckets that never occur in the sample have no training signal, so their weights and factors stay 0.
        is_active = np.zeros(len(scales), bool)
        examples = []
        for doc_id, label, entries in _iter_packed_examples(sample, terms, scales):
            is_active[np.frombuffer(entries, ENTRY)["column"]] = True
            examples.append((doc_id, label, spill_file.tell(), len(entries)))
            spill_file.write(entries)

        index = pd.DataFrame(
            examples, columns=["doc_id", "label", "start", "size"]
        ).sort_values(["doc_id", "label"])
        starts = index["start"].to_numpy()
        sizes = index["size"].to_numpy()
        features = SpilledRows(
            spill_file, starts, sizes, np.cumsum(is_active) - 1, is_active.sum()
        )
        fitted = FactorizationMachine.fit(
            features, index["label"].to_numpy(float), rank, sparsity=0.2, shrinkage=2
        )

    weights = np.zeros(len(is_active), np.float32)
    factors = np.zeros((len(is_active), rank), np.float32)
    weights[is_active], factors[is_active] = fitted.weights, fitted.factors
    return ToxicityModel(
        terms, scales, FactorizationMachine(fitted.bias, weights, factors)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 and a ``predicted`` column that is 1 if the score is at least ``threshold``.

    Each score depends only on the row's own text, so duplicate rows and ids have no effect. Texts are never truncated,
    null texts are scored as empty, and other columns pass through. A model trained without toxic examples flags
    nothing.
    """
    return with_scores(docs, model.probabilities, threshold)


def _extract_terms(
    texts: Texts, selected_terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, and the row index and hash of each term occurrence.

    If ``selected_terms`` is given, return feature indices instead of hashes. The selected terms come first, followed
    by the hash buckets for all other terms.
    """
    words = texts.lower().words(NOT_ALPHANUMERIC)
    codes, vocabulary = words.encode()
    vocabulary = Texts.of(vocabulary)
    n_terms = 1 + np.clip(
        vocabulary.lengths - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1
    )
    word_indices = parent_indices(n_terms)
    term_lengths = concat_ranges(np.full_like(n_terms, _SHORTEST_STEM), n_terms)
    term_lengths[lengths_to_offsets(n_terms)[1:] - 1] = vocabulary.lengths
    hashes = Words(
        vocabulary.data,
        vocabulary.offsets[word_indices],
        term_lengths,
        lengths_to_offsets(n_terms),
    ).hashes()
    terms = hashes.view(np.int64) & (2**_HASH_BITS - 1)
    if selected_terms is not None:
        term_indices = pd.Index(selected_terms).get_indexer(terms)
        terms = np.where(
            term_indices >= 0, term_indices, len(selected_terms) + terms % _BUCKETS
        )
    return (
        words.counts,
        np.repeat(words.rows, n_terms[codes]),
        terms[concat_ranges(lengths_to_offsets(n_terms)[codes], n_terms[codes])],
    )


def _extract_features(
    texts: Texts, terms: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Build one sparse row per text: log1p of its term, bucket and word counts, multiplied by ``scales``."""
    word_counts, rows, columns = _extract_terms(texts, terms)
    n_features = len(scales)
    word_count_indices = np.arange(1, len(texts) + 1) * n_features - 1
    flat_indices, counts = np.unique(
        np.append(rows * n_features + columns, word_count_indices), return_counts=True
    )
    row_ends = np.searchsorted(flat_indices, word_count_indices, "right")
    columns = (flat_indices % n_features).astype(np.int32)
    counts[row_ends - 1] = word_counts
    return SparseRows(
        np.append(0, row_ends), columns, np.log1p(counts) * scales[columns], n_features
    )


def _iter_packed_examples(
    sample: DataFrame, terms: np.ndarray, scales: np.ndarray
) -> Iterator[Row]:
    """Stream (doc_id, label, packed features) rows to the driver, for about one block of sampled text at a time."""

    def pack_features(block: pa.RecordBatch) -> list:
        return [_extract_features(Texts.of(block["text"]), terms, scales).packed()]

    text_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = map_blocks(
        sample, pack_features, "entries binary", keep=["doc_id", "label"]
    )
    return packed.repartition(text_bytes // BLOCK_BYTES + 1, "doc_id").toLocalIterator()


def _select_terms(
    sample: DataFrame, top_k: int, scratch: ScratchTables
) -> tuple[np.ndarray, np.ndarray]:
    """Select the ``top_k`` terms most associated with toxicity and the ``top_k`` most frequent terms.

    Returns the terms and the scale of each feature. A term's scale grows with its log-count ratio between the two
    classes (Wang and Manning, 2012), so regularisation does not suppress rare terms that occur only in toxic texts.
    The hash buckets and the word count get the minimum scale.
    """

    def count_terms(block: pa.RecordBatch) -> list:
        _, rows, terms = _extract_terms(Texts.of(block["text"]))
        term_row_keys, counts = np.unique(terms << 32 | rows, return_counts=True)
        terms, term_indices = np.unique(term_row_keys >> 32, return_inverse=True)
        counts, is_toxic = (
            np.minimum(counts, _USES_PER_TEXT),
            block["label"].to_numpy()[term_row_keys & (2**32 - 1)],
        )
        return [
            terms,
            *(
                np.bincount(term_indices, weights).astype(float)
                for weights in (counts, counts * is_toxic, is_toxic)
            ),
        ]

    metrics = ("uses", "toxic_uses", "toxic_texts")
    term_stats = map_blocks(
        sample,
        count_terms,
        "term bigint, " + ", ".join(f"{name} double" for name in metrics),
    )
    term_stats = scratch.add(
        term_stats.groupBy("term").agg(*[F.sum(name).alias(name) for name in metrics])
    )
    n_total = F.col("uses")
    n_toxic = F.col("toxic_uses")
    toxic_rate = (
        term_stats.agg((F.sum(n_toxic) + 1) / (F.sum(n_total) + 2)).first()[0] or 0.5
    )

    def g_test_component(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_test_component(n_toxic, n_total * toxic_rate) + g_test_component(
        n_total - n_toxic, n_total * (1 - toxic_rate)
    )
    term_stats = term_stats.withColumn(
        "ratio",
        F.abs(
            F.log(
                (n_toxic / toxic_rate + 1)
                / ((n_total - n_toxic) / (1 - toxic_rate) + 1)
            )
        ),
    )
    toxic_terms = term_stats.where(
        (n_toxic > n_total * toxic_rate) & (F.col("toxic_texts") > 1)
    ).orderBy(g_statistic.desc(), "term")
    selected_rows = toxic_terms.take(top_k) + term_stats.orderBy(
        n_total.desc(), "term"
    ).take(top_k)
    log_ratios = dict(sorted((row["term"], row["ratio"]) for row in selected_rows))
    feature_log_ratios = np.pad(
        np.array(list(log_ratios.values()), np.float32), (0, _BUCKETS + 1)
    )
    return (
        np.array(list(log_ratios), np.int64),
        _LEAST_SCALE + _SCALE_PER_NAT * feature_log_ratios,
    )
