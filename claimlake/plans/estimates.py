"""Approximate KPIs and machine learning models for accepted claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.learning import anomalies, forecast, late_claims, segments
from claimlake.learning.expected_amount import ExpectedAmountModel
from claimlake.models.silver import build_silver_claims
from claimlake.models.warehouse import Warehouse
from claimlake.plans.inputs import (
    SILVER_CTE,
    read_accepted_claims,
    resolve_output_folder,
    silver,
)
from claimlake.reports import approximate
from claimlake.sources.scratch import releases_scratch
from claimlake.sources.tables import read_table

# The latest accident year in the data. Models are trained on earlier years and evaluated on this one.
HELD_OUT_YEAR = 2025


def approx_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs with an approximate median and provider count, for when exact ones are too expensive."""
    return approximate.monthly_kpis(silver(spark, data_dir))


def approx_distinct_insured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches per type and month, and use them to estimate distinct claimants per month, year and overall."""
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, output_dir)}/modelos")
    sketches_df = warehouse.replace(
        "resumen_asegurados",
        approximate.build_insured_sketches(silver(spark, data_dir)),
    )
    return approximate.insured_by_period(sketches_df)


def approx_provider_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate claim amount quantiles for each approved provider."""
    return approximate.provider_quantiles(
        silver(spark, data_dir), read_table(spark, data_dir, "providers")
    )


@releases_scratch
def expected_amount_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the expected amount model, then reload it to score the holdout claims."""
    claims_df = silver(spark, data_dir)
    cutoff = date(HELD_OUT_YEAR, 1, 1)
    model_table = Warehouse(
        spark, f"{resolve_output_folder(spark, output_dir)}/modelos"
    ).table("importe_esperado")
    ExpectedAmountModel.fit(claims_df, cutoff).save(model_table)
    holdout_df = (
        ExpectedAmountModel.load(model_table)
        .score(claims_df)
        .filter(F.col("dia") >= cutoff)
    )
    return holdout_df.select("fila_id", "importe_reclamado", "importe_esperado")


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout year's monthly claim counts per type from earlier years, alongside the actuals."""
    insurance_types_df = read_table(spark, data_dir, "insurance_types")
    return forecast.forecast_monthly_volume(
        silver(spark, data_dir), insurance_types_df, HELD_OUT_YEAR
    )


def filing_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a development triangle of claim count and cost by type, accident month and months until acceptance."""
    return late_claims.build_delay_triangle(
        build_silver_claims(read_accepted_claims(spark, data_dir))
    )


FILING_DELAY_TRIANGLE_SQL = f"""WITH {SILVER_CTE}
SELECT tipo AS tipo_seguro, date_trunc('month', dia)::DATE AS mes,
    greatest(date_diff('month', dia, make_timestamp(epoch_us(aceptado_en))), 0)::INT AS meses_demora,
    count(*) AS siniestros, sum(importe) AS importe
FROM silver WHERE tipo IS NOT NULL AND dia IS NOT NULL GROUP BY 1, 2, 3"""


def late_claims_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported and estimated ultimate claim count and cost per accident month, as of the holdout year end."""
    return late_claims.estimate_ultimate_claims(
        filing_delay_triangle(spark, data_dir), date(HELD_OUT_YEAR, 12, 31)
    )


LATE_CLAIMS_ESTIMATE_SQL = f"""WITH known AS (
    SELECT *, date_diff('month', mes, DATE '{HELD_OUT_YEAR}-12-01') AS age FROM ({FILING_DELAY_TRIANGLE_SQL})
    WHERE meses_demora <= age
),
weighted AS (SELECT *, pow(0.5, min(meses_demora) OVER (PARTITION BY tipo_seguro, mes)) AS w FROM known),
factors AS (
    SELECT tipo_seguro, step, nullif(sum(w * siniestros) FILTER (meses_demora < step), 0) AS base,
        pow(least(base, 1), 2) AS trust,
        1 + trust * sum(w * siniestros) FILTER (meses_demora = step) / base AS of_claims,
        1 + trust * sum(w * importe) FILTER (meses_demora = step)
            / nullif(sum(w * importe) FILTER (meses_demora < step), 0) AS of_cost
    FROM weighted JOIN (SELECT DISTINCT meses_demora AS step FROM known) ON step BETWEEN meses_demora AND age
    GROUP BY 1, 2
),
months AS (SELECT tipo_seguro, mes, age, sum(siniestros)::BIGINT AS n, sum(importe) AS cost FROM known GROUP BY ALL)
SELECT m.tipo_seguro, mes, n AS siniestros, cost AS importe,
    n * coalesce(product(of_claims), 1) AS siniestros_finales, cost * coalesce(product(of_cost), 1) AS importe_final
FROM months m LEFT JOIN factors f ON m.tipo_seguro = f.tipo_seguro AND step > age GROUP BY 1, 2, 3, 4"""


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster approved providers into four segments by their mix of low, medium and high claim amounts."""
    return segments.cluster_providers(
        silver(spark, data_dir), read_table(spark, data_dir, "providers")
    )


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each accepted claim from its amount, provider, filing delay and claimant history."""
    return anomalies.anomaly_scores(read_accepted_claims(spark, data_dir))
