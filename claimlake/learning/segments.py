"""Segment providers by their shares of low, medium and high claims, for peer group comparison."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.models.silver import to_reporting_view
from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import materialize

_CATEGORY_BY_SHARE_COLUMN = {
    "cuota_bajo": "BAJO",
    "cuota_medio": "MEDIO",
    "cuota_alto": "ALTO",
}
_MAX_KMEANS_ATTEMPTS = 10
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5


def compute_category_shares(silver_df: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute the claim count and amount category shares of each approved provider with claims of its own type."""
    provider_claims = join_lookup(
        to_reporting_view(silver_df),
        providers,
        ["codigo_proveedor", "tipo_seguro"],
        "left_semi",
    )
    shares = [
        F.expr(f"count_if(categoria_importe = '{category}') / count(*) AS {name}")
        for name, category in _CATEGORY_BY_SHARE_COLUMN.items()
    ]
    return provider_claims.groupBy("codigo_proveedor").agg(
        F.count("*").alias("siniestros"), *shares
    )


def cluster_providers(
    silver_df: DataFrame, providers: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Return `compute_category_shares` with a k-means ``segmento``, numbered from 0 in ascending order of cost.

    Produces fewer than ``n_segments`` segments only if there are fewer distinct share vectors.
    """
    shares_df = materialize(
        compute_category_shares(silver_df, providers).sortWithinPartitions(
            "codigo_proveedor"
        )
    )
    sum_squares_expr = sum(
        F.var_pop(name) for name in _CATEGORY_BY_SHARE_COLUMN
    ) * F.count("*")
    n_distinct, total_sum_squares = shares_df.agg(
        F.count_distinct(*_CATEGORY_BY_SHARE_COLUMN), sum_squares_expr
    ).first()
    if min(n_segments, n_distinct) < 2:
        return shares_df.withColumn("segmento", F.lit(0))

    features_df = shares_df.withColumn(
        "features", array_to_vector(F.array(*_CATEGORY_BY_SHARE_COLUMN))
    )
    model = _fit_best_kmeans(
        features_df, min(n_segments, n_distinct), total_sum_squares
    )
    cost_sort_keys = [
        (high - low, medium) for low, medium, high in model.clusterCenters()
    ]
    segment_ids = F.lit(
        [sorted(cost_sort_keys).index(sort_key) for sort_key in cost_sort_keys]
    )
    return model.transform(features_df).select(
        *shares_df.columns, F.get(segment_ids, F.col("prediction")).alias("segmento")
    )


def _fit_best_kmeans(
    features_df: DataFrame, n_segments: int, total_sum_squares: float
) -> KMeansModel:
    """Return the best k-means fit, retrying with new seeds on empty clusters or low explained variance."""
    attempts = []
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=n_segments, seed=seed, maxIter=200, tol=1e-9).fit(features_df)
        n_empty_clusters = n_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        attempts.append((n_empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not n_empty_clusters
            and model.summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_squares
        ):
            break
    return min(attempts)[-1]
