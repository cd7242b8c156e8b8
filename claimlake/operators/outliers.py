"""Per-group outlier detection based on the mean and standard deviation.

There are only a few large groups, so statistics are aggregated and joined back. A window function would sort
all rows with only one task per group.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import materialize, releases_scratch

# Enough bins for one-cent resolution when a range spans less than 20,000.
HISTOGRAM_BINS = 2**21

# Very large values are scaled down so that their sums and squares do not overflow a double.
_VAST, _VAST_SCALE = 1e100, 2.0**-600


def compute_group_statistics(
    rows: DataFrame, key: str, value: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean (media) and sample standard deviation (desviacion) of ``value`` per key, plus ``extra_aggs``."""
    # If a statistic overflows, values under the threshold are far below its precision and can be treated as zero.
    scaled = F.when(F.abs(value) > _VAST, value * _VAST_SCALE).when(
        value.isNotNull(), 0.0
    )

    def aggregate_safely(agg_func: Callable[[Column], Column]) -> Column:
        return F.when(F.abs(agg_func(value)) < math.inf, agg_func(value)).otherwise(
            agg_func(scaled) / _VAST_SCALE
        )

    # Clamp the mean to [min, max]: with zero variance, floating-point error could flag every value as an outlier.
    mean = F.greatest(F.min(value), F.least(aggregate_safely(F.avg), F.max(value)))
    stddev = aggregate_safely(F.stddev_samp)
    return rows.groupBy(key).agg(
        mean.alias("media"), stddev.alias("desviacion"), *extra_aggs
    )


def outlier_class(value: Column, deviations: float) -> Column:
    """Classify ``value`` as OUTLIER_SUPERIOR, OUTLIER_INFERIOR or NORMAL. Requires the group statistics columns."""
    threshold = F.col("desviacion") * deviations
    return (
        F.when(value > F.col("media") + threshold, "OUTLIER_SUPERIOR")
        .when(value < F.col("media") - threshold, "OUTLIER_INFERIOR")
        .otherwise("NORMAL")
    )


def with_outlier_class(
    rows: DataFrame, key: str, value: Column, deviations: float, *extra_aggs: Column
) -> DataFrame:
    """Add group statistics and ``tipo_outlier`` to every row. Null keys form their own group."""
    stats_df = materialise(compute_group_statistics(rows, key, value, *extra_aggs))
    joined_df = join_lookup(rows, stats_df, [key], match_nulls=True)
    return joined_df.withColumn("tipo_outlier", outlier_class(value, deviations))


@releases_scratch
def clip_until_stable(
    rows: DataFrame,
    key: str,
    value: str,
    deviations: float,
    cells: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Apply iterative sigma clipping to each non-null key until convergence and return the removed rows.

    Each row includes the pass that removed it (ronda) and that pass's media and desviacion.

    A pass always retains a contiguous range of values, so passes run on a histogram of at most ``cells`` bins per
    key rather than on the rows. Results are exact as long as the clipping bounds fall between bins. When a bound
    splits a bin, Spark builds a finer histogram of the remaining range from the distinct values.
    """
    counts_df = materialize(
        rows.groupBy(key, F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    )
    range_aggs = (
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.lit(0).alias("ronda"),
    )
    ranges_df = materialise(counts_df.groupBy(key).agg(*range_aggs))
    passes_df = None
    while passes_df is None or not ranges_df.isEmpty():
        new_df = materialise(
            _compute_exact_passes(
                _build_histogram(counts_df, ranges_df, key, cells), key, deviations
            )
        )
        passes_df = (
            new_df if passes_df is None else materialise(passes_df.unionByName(new_df))
        )
        ranges_df = new_df.where("_splits_cell").select(key, "_low", "_high", "ronda")

    history_df = passes_df.groupBy(key).agg(
        F.max("_low").alias("_low"),
        F.min("_high").alias("_high"),
        F.sort_array(
            F.collect_list(F.struct("ronda", "media", "desviacion", "_low", "_high"))
        ).alias("_passes"),
    )
    outliers_df = join_lookup(rows, history_df, [key]).where(
        ~F.col(value).between(F.col("_low"), F.col("_high"))
    )
    first = F.get(
        F.filter(
            "_passes",
            lambda bounds: ~F.col(value).between(bounds["_low"], bounds["_high"]),
        ),
        0,
    )
    return outliers_df.withColumn("_pass", first).select(
        *rows.columns, "_pass.ronda", "_pass.media", "_pass.desviacion"
    )


def _build_histogram(
    counts_df: DataFrame, ranges_df: DataFrame, key: str, cells: int
) -> DataFrame:
    """Compute each bin's count, min, max and scaled moments. Moments are taken about the bin edge for precision."""
    width = f"((_high - _low) / {cells})"
    in_range_df = join_lookup(counts_df, ranges_df.where(f"{width} > 0"), [key]).where(
        "_value BETWEEN _low AND _high"
    )
    bin_edge = F.expr(
        f"least(_low + floor((_value - _low) / {width}) * {width}, _high)"
    )
    scale = F.when(F.abs("_value") > _VAST, _VAST_SCALE).otherwise(1.0)
    binned_df = in_range_df.withColumns({"edge": bin_edge, "scale": scale})
    return binned_df.groupBy(key, "ronda", "edge", "scale").agg(
        F.sum("_rows").alias("rows"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
        F.expr("sum(_rows * ((_value - edge) * scale))").alias("offsets"),
        F.expr("sum(_rows * pow((_value - edge) * scale, 2))").alias("squares"),
    )


def _compute_exact_passes(
    histogram_df: DataFrame, key: str, deviations: float
) -> DataFrame:
    """Return one row per clipping pass that removes values, stopping after the first pass that splits a bin."""

    def clip_group(group_key, cells):
        import pandas as pd

        key_value, prior_passes = group_key
        shift = cells.offsets / cells.rows
        cells["centre"] = (cells.edge + shift / cells.scale).clip(
            cells.least, cells.greatest
        )
        cells["spread"] = (
            (cells.squares - cells.offsets * shift)
            .clip(lower=0)
            .where(cells.least < cells.greatest, 0)
        )
        passes, splits_bin = [], False
        while not splits_bin and cells.least.min() < cells.greatest.max():
            row_count = cells.rows.sum()
            scale = cells.scale.min()
            bin_means = cells.centre * scale
            squared_deviations = cells.spread * (scale / cells.scale) ** 2
            mean = (cells.rows * bin_means).sum() / row_count
            stddev = (
                (squared_deviations + cells.rows * (bin_means - mean) ** 2).sum()
                / (row_count - 1)
            ) ** 0.5
            mean = float(mean / scale)
            stddev = float(stddev / scale)
            lower_bound = max(cells.least.min(), mean - deviations * stddev)
            upper_bound = min(cells.greatest.max(), mean + deviations * stddev)
            in_bounds = (cells.least >= lower_bound) & (cells.greatest <= upper_bound)
            if in_bounds.all():
                break
            splits_bin = (
                ~in_bounds
                & (cells.greatest >= lower_bound)
                & (cells.least <= upper_bound)
            ).any()
            passes.append(
                (
                    key_value,
                    prior_passes + len(passes) + 1,
                    mean,
                    stddev,
                    lower_bound,
                    upper_bound,
                    splits_bin,
                )
            )
            cells = cells[in_bounds]
        return pd.DataFrame(passes)

    key_type = histogram_df.schema[key].dataType.simpleString()
    pass_schema = "ronda int, media double, desviacion double, _low double, _high double, _splits_cell boolean"
    return histogram_df.groupBy(key, "ronda").applyInPandas(
        clip_group, f"`{key}` {key_type}, {pass_schema}"
    )
