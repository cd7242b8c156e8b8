"""Mix data sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimlake.llm.documents import DOCUMENT_KEY, to_keyed_documents, restore_columns
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.session import shuffle_partitions

# A document's copies are generated in batches of this size, to spread a heavily upsampled source across many tasks.
_LOT = 64
_KEY_BITS = 52


def compute_sampling_rates(
    docs: DataFrame, weights: Mapping[str, float], default_weight=0.0, epochs=1.0
) -> DataFrame:
    """Return n_docs, n_bytes, target_share and rate (mean copies per document to reach that share) for each source.

    Shares are measured in bytes of text, for a mixture ``epochs`` times the size of ``docs``. The null source and
    sources missing from ``weights`` use ``default_weight``. Weights are normalised to sum to 1 over the sources that
    contain text. The rate is 0 for a source without text, and for every source if all weights are 0.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), default_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight_map = F.create_map(
        *[
            F.lit(item)
            for source, weight in weights.items()
            for item in (source, float(weight))
        ]
    )
    weight = F.coalesce(
        weight_map.cast("map<string, double>")[F.col("source")],
        F.lit(float(default_weight)),
    )
    stats_df = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.count("*").alias("n_docs"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"),
    )
    stats_df = materialise(
        stats_df.withColumn(
            "weight", F.when(F.col("n_bytes") > 0, weight).otherwise(0.0)
        )
    )
    total_weight, total_bytes = stats_df.agg(F.sum("weight"), F.sum("n_bytes")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_bytes or 0)) / F.greatest("n_bytes", F.lit(1))
    return stats_df.select(
        "source", "n_docs", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    default_weight=0.0,
    epochs=1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` has its target share in expectation, then shuffle them.

    A document's copy count is the Poisson quantile of a hash of the document and ``seed``, at its source's rate (see
    `compute_sampling_rates`). Counts are therefore deterministic across task retries and partitionings.

    Returns one row per copy, adding n_copies, copy (zero-based) and shuffle_key. Rows are globally sorted by that
    pseudo-random key. Null and empty texts count as zero bytes but are sampled like the rest of their source; very
    long texts count in full. Duplicate rows are each sampled, with the same copy count.
    """
    rates_df = compute_sampling_rates(docs, weights, default_weight, epochs).select(
        "source", "rate"
    )
    keyed_df = to_keyed_documents(docs).withColumn(
        "source", F.col("row.source").cast("string")
    )
    with_rates_df = join_lookup(keyed_df, rates_df, ["source"], match_nulls=True)
    uniform = (_random_bits(seed, F.lit(-1)) + 0.5) / 2**_KEY_BITS
    with_counts_df = with_rates_df.withColumn(
        "n_copies", F.pandas_udf(poisson_quantile, LongType())(uniform, "rate")
    )

    batches_df = with_counts_df.selectExpr(
        "*",
        f"explode(IF(n_copies > 0, sequence(0L, n_copies - 1, {_LOT}L), NULL)) AS lot",
    )
    n_partitions = shuffle_partitions(docs.sparkSession)
    if not rates_df.where(F.col("rate") > _LOT).isEmpty():
        batches_df = batches_df.repartition(n_partitions, *DOCUMENT_KEY, "lot")
    copies_df = batches_df.selectExpr(
        "*", f"explode(sequence(lot, least(lot + {_LOT}, n_copies) - 1)) AS copy"
    )

    # The key is uniformly distributed, so range partition bounds are known without the sampling pass of a global sort.
    copies_df = copies_df.withColumn("shuffle_key", _random_bits(seed, F.col("copy")))
    copies_df = restore_columns(
        copies_df, docs, ["text", "n_copies", "copy", "shuffle_key"]
    )
    partition_id = F.expr(f"int(shuffle_key DIV {2**_KEY_BITS // n_partitions + 1})")
    return copies_df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key", "doc_id", "copy"
    )


def poisson_quantile(uniform: pd.Series, rate: pd.Series) -> pd.Series:
    """Return the smallest count whose Poisson CDF is at least ``uniform``. Supports arbitrarily large rates."""
    counts = np.zeros(len(rate), np.int64)
    for mean, rows in rate.groupby(rate.to_numpy()).indices.items():
        if mean > 0:
            # The tail probability outside this range is smaller than the resolution of the uniform values.
            half_width = 10 * math.sqrt(mean) + 30
            support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
            log_mass = np.cumsum(np.append(0.0, math.log(mean) - np.log(support[1:])))
            cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
            counts[rows] = support[
                np.searchsorted(cumulative / cumulative[-1], uniform.to_numpy()[rows])
            ]
    return pd.Series(counts)


def _random_bits(seed: int, salt: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *DOCUMENT_KEY, salt.cast("bigint")), 64 - _KEY_BITS
    )
