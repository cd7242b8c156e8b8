"""Anomaly scores for accepted claims, used to prioritise review by claim handlers.

Four features are each scored by their empirical tail probability among claims of the same type, following Li et
al., "ECOD: Unsupervised outlier detection using empirical cumulative distribution functions" (2022). A feature's
rarity is -log10(p), so 3 means one claim in a thousand, and the anomaly score is the sum of the four rarities. For a
missing or invalid value, p is the fraction of claims with no usable value for that feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions import dates
from claimlake.functions.money import finite_or_null
from claimlake.functions.text import normalised_type
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.reports.timelines import with_claimant_history
from claimlake.sources.scratch import materialize, releases_scratch

# Tail count per feature; "below" and "above" are cumulative claim counts that include the current bucket.
# Amount and delay are two-tailed. Only long histories and rarely used providers count as anomalous.
_TAIL_EXPRESSIONS = {
    "importe": "2 * least(below, above)",
    "proveedor": "below",
    "demora": "2 * least(below, above)",
    "historial": "above",
}
_CLAIM_COLUMNS = ("fila_id", "oficina_id", "siniestro_id", "tipo_seguro")
_FEATURE_COLUMNS = (
    "importe_reclamado",
    "codigo_proveedor",
    "demora_dias",
    "previos_365d",
)


@releases_scratch
def anomaly_scores(accepted: DataFrame) -> DataFrame:
    """Return each accepted claim with its features, their rarities, its score (puntuacion) and its rarest feature."""
    bucket_exprs = {
        "importe": _log_bucket(
            F.when(
                F.col("importe_reclamado") > 0,
                finite_or_null(F.col("importe_reclamado")),
            ),
            32,
        ),
        "proveedor": F.when(
            F.col("codigo_proveedor").isNotNull(), F.xxhash64("codigo_proveedor")
        ),
        "demora": _log_bucket(F.col("demora_dias"), 8),
        "historial": _log_bucket(F.col("previos_365d"), 2),
    }
    scored_df = materialize(_build_features(accepted).withColumns(bucket_exprs))
    rarity_scores = materialise(_compute_rarity_scores(scored_df))
    for feature in _TAIL_EXPRESSIONS:
        feature_scores = rarity_scores.filter(F.col("trait") == feature)
        lookup_df = feature_scores.selectExpr(
            "tipo_seguro", f"level AS {feature}", f"rarity AS rareza_{feature}"
        )
        scored_df = join_lookup(
            scored_df, lookup_df, ["tipo_seguro", feature], match_nulls=True
        )

    rarity_columns = [f"rareza_{feature}" for feature in _TAIL_EXPRESSIONS]
    top_feature = F.coalesce(
        *[
            F.when(F.col(name) == F.greatest(*rarity_columns), feature)
            for feature, name in zip(_TAIL_EXPRESSIONS, rarity_columns)
        ]
    )
    score = F.expr(" + ".join(rarity_columns))
    return scored_df.select(
        *_CLAIM_COLUMNS,
        *_FEATURE_COLUMNS,
        *rarity_columns,
        score.alias("puntuacion"),
        top_feature.alias("factor_principal"),
    )


def _build_features(accepted: DataFrame) -> DataFrame:
    accident_date = dates.exact_day(F.col("fecha_accidente"))
    features_df = accepted.withColumns(
        {
            "tipo_seguro": normalised_type(F.col("tipo_seguro")),
            "dia": accident_date,
            "demora_dias": F.datediff(
                dates.utc_day(F.col("aceptado_en")), accident_date
            ),
        }
    )
    return with_claimant_history(features_df).select(*_CLAIM_COLUMNS, *_FEATURE_COLUMNS)


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Bucket ``value`` on a monotonic signed log scale, keeping cardinality low regardless of the number of claims."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * buckets_per_doubling)


def _compute_rarity_scores(bucketed_df: DataFrame) -> DataFrame:
    """Compute the rarity of each feature bucket within each insurance type.

    Providers are ordered by claim count, and those with equal counts share one row in the window aggregations.
    """
    unpivoted_df = bucketed_df.unpivot(
        "tipo_seguro", list(_TAIL_EXPRESSIONS), "trait", "level"
    )
    histogram = unpivoted_df.groupBy("tipo_seguro", "trait", "level").agg(
        F.count("*").alias("claims")
    )
    position = F.expr("if(trait = 'proveedor' AND level IS NOT NULL, claims, level)")
    histogram = materialise(histogram.withColumn("position", position))
    keys = ["tipo_seguro", "trait", "position"]
    feature_window = Window.partitionBy("tipo_seguro", "trait")
    non_null_count = F.expr("if(position IS NULL, 0, claims)")
    position_counts = histogram.groupBy(*keys).agg(F.sum("claims").alias("claims"))
    cumulative_counts = position_counts.withColumns(
        {
            "below": F.sum(non_null_count).over(feature_window.orderBy("position")),
            "above": F.sum(non_null_count).over(
                feature_window.orderBy(F.desc("position"))
            ),
            "total": F.sum("claims").over(feature_window),
        }
    )
    tail_count = F.when(F.col("position").isNull(), F.col("claims"))
    for feature, expression in _TAIL_EXPRESSIONS.items():
        tail_count = tail_count.when(
            F.col("trait") == feature, F.least(F.expr(expression), "total")
        )
    rarity_scores = cumulative_counts.select(
        *keys, F.log10(F.col("total") / tail_count).alias("rarity")
    )
    return join_lookup(histogram, rarity_scores, keys, match_nulls=True).select(
        "tipo_seguro", "trait", "level", "rarity"
    )
