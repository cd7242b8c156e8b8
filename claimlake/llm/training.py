"""Shared classifier utilities: the holdout split, bounded training samples, an optimiser and document scoring."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.documents import to_keyed_documents, map_blocks, restore_columns
from claimlake.llm.texts import Texts


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one (doc_id, label) row per non-holdout document that has 0 or 1, but not both, in ``label_column``."""
    binary_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    train_labels = binary_labels.filter(
        F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    label_ranges = train_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return label_ranges.filter("label = greatest").drop("greatest")


def sample_ids(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample ``df`` deterministically by taking the ``max_rows`` rows with the smallest doc_id hashes.

    Rows are pre-filtered by a hash threshold before sorting. Otherwise every task would emit its own top ``max_rows``.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    return (
        df.filter(uniform_hash <= (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(uniform_hash, "doc_id")
        .limit(max_rows)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner-join a bounded ``sample`` to its document texts, keeping the minimum text for duplicate ids.

    The sample is broadcast, so only the matching texts are shuffled.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def with_scores(
    docs: DataFrame, score_fn: Callable[[Texts], np.ndarray], threshold: float
) -> DataFrame:
    """Add ``score``, computed by ``score_fn``, and ``predicted``: 1 if the score is at least ``threshold``, else 0."""
    keyed_docs = to_keyed_documents(docs).select("row", "text")
    scored = map_blocks(
        keyed_docs,
        lambda block: [score_fn(Texts.of(block["text"]))],
        "score double",
        keep=["row", "text"],
    )
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return restore_columns(scored, docs, scored.columns[1:])


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0. Updates ``parameters`` in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, total_steps: int
    ):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._taken)
                / (np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-6)
            )
