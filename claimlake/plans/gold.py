"""Gold-layer reports on claim costs and amount outliers."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.plans.inputs import (
    ACCEPTED_CTE,
    SILVER_CTE,
    read_accepted_claims,
    hundredths_sql,
    silver,
)
from claimlake.reports import gold, outliers


def gold_kpi_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main KPIs per line of business: volume, total cost, mean cost and share of cost."""
    return gold.kpi_by_type(read_accepted_claims(spark, data_dir))


GOLD_KPI_BY_TYPE_SQL = f"""WITH {ACCEPTED_CTE}
SELECT tipo_seguro, count(*) AS total_siniestros, sum(cents) / 100 AS total_coste,
    {hundredths_sql("sum(cents)", "count(cents)")} AS coste_medio,
    {hundredths_sql("10000 * sum(cents)", "(SELECT sum(cents) FROM accepted)")} AS pct_sobre_total
FROM accepted GROUP BY tipo_seguro"""


def gold_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly cost per insurance type and the percentage change from the previous year with data."""
    return gold.yearly_change(read_accepted_claims(spark, data_dir))


GOLD_YEARLY_CHANGE_SQL = f"""WITH {ACCEPTED_CTE},
years AS (
    SELECT tipo_seguro, year(dia)::INT AS anio_accidente, count(*) AS total_siniestros, sum(cents) AS cost
    FROM accepted GROUP BY ALL
),
paired AS (SELECT *, lag(cost) OVER (PARTITION BY tipo_seguro ORDER BY anio_accidente NULLS FIRST) AS was FROM years)
SELECT tipo_seguro, anio_accidente, total_siniestros, cost / 100 AS coste_total,
    {hundredths_sql("10000 * (cost - was)", "was")} AS variacion_pct_anual
FROM paired"""


def gold_provider_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by total claim cost within each insurance type."""
    return gold.provider_rank(read_accepted_claims(spark, data_dir))


GOLD_PROVIDER_RANK_SQL = f"""WITH {ACCEPTED_CTE}
SELECT tipo_seguro, codigo_proveedor, count(*) AS siniestros, sum(cents) / 100 AS coste_total,
    rank() OVER (PARTITION BY tipo_seguro ORDER BY sum(cents) DESC NULLS LAST)::INT AS ranking_por_tipo
FROM accepted GROUP BY 1, 2"""


def top_providers_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (provider, insurance type) pairs by total claimed amount."""
    return gold.top_providers(silver(spark, data_dir))


TOP_PROVIDERS_BY_COST_SQL = f"""WITH {SILVER_CTE}
SELECT row_number() OVER (ORDER BY sum(cents) DESC, codigo_proveedor NULLS LAST, tipo NULLS LAST)::INT AS puesto,
    codigo_proveedor, tipo AS tipo_seguro, count(*) AS total_siniestros, sum(cents) / 100 AS importe_total
FROM silver GROUP BY codigo_proveedor, tipo QUALIFY puesto <= 10"""


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's share of claim count and cost per insurance type."""
    return gold.seasonal_index(silver(spark, data_dir))


SEASONAL_INDEX_SQL = f"""WITH {SILVER_CTE}
SELECT tipo AS tipo_seguro, mes_accidente, count(*) AS siniestros, sum(cents) / 100 AS importe_total,
    {hundredths_sql("10000 * count(*)", "sum(count(*)) OVER (PARTITION BY tipo)")} AS indice_siniestros,
    {hundredths_sql("10000 * sum(cents)", "sum(sum(cents)) OVER (PARTITION BY tipo)")} AS indice_importe
FROM silver GROUP BY tipo, mes_accidente"""


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claim count, cost and distinct claimants by type, year and provider, with subtotals and a grand total."""
    return gold.rollup(silver(spark, data_dir))


KPI_ROLLUP_SQL = f"""WITH {SILVER_CTE}
SELECT (3 - bit_count(grouping(tipo, anio_accidente, codigo_proveedor)))::INT AS nivel, tipo AS tipo_seguro,
    anio_accidente, codigo_proveedor, count(*) AS siniestros, sum(importe) AS importe_total,
    count(DISTINCT dni_asegurado) AS asegurados
FROM silver GROUP BY ROLLUP (tipo, anio_accidente, codigo_proveedor) HAVING count(*) > 0"""


def gold_high_impact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims more than two standard deviations above the mean for their insurance type."""
    df = read_accepted_claims(spark, data_dir).select(
        "fila_id", "siniestro_id", "tipo_seguro", "importe_reclamado"
    )
    return outliers.high_impact_claims(df)


GOLD_HIGH_IMPACT_CLAIMS_SQL = f"""WITH {ACCEPTED_CTE}
SELECT fila_id, siniestro_id, tipo_seguro, importe_reclamado,
    {hundredths_sql("sum(cents) OVER peers", "count(*) OVER peers")} AS media_tipo,
    round(stddev_samp(cents) OVER peers) / 100 AS stddev_tipo
FROM accepted WHERE cents IS NOT NULL WINDOW peers AS (PARTITION BY tipo_seguro)
QUALIFY cents > avg(cents) OVER peers + 2 * stddev_samp(cents) OVER peers"""


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts per type, used as the baseline for outlier detection."""
    return outliers.amount_statistics(silver(spark, data_dir))


AMOUNT_STATISTICS_SQL = f"""WITH {SILVER_CTE}
SELECT tipo AS tipo_seguro, avg(importe) AS media, stddev_samp(importe) AS desviacion, count(*) AS siniestros
FROM silver WHERE tipo IS NOT NULL GROUP BY tipo"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver claims more than three standard deviations above or below the mean for their insurance type."""
    output_cols = (
        "fila_id",
        "siniestro_id",
        "tipo_seguro_normalizado",
        "importe_reclamado",
        "codigo_proveedor",
    )
    return outliers.amount_outliers(silver(spark, data_dir).select(*output_cols))


AMOUNT_OUTLIERS_SQL = f"""WITH {SILVER_CTE}
SELECT fila_id, siniestro_id, tipo AS tipo_seguro_normalizado, importe_reclamado, codigo_proveedor,
    avg(importe) OVER peers AS media, stddev_samp(importe) OVER peers AS desviacion,
    if(importe > media, 'OUTLIER_SUPERIOR', 'OUTLIER_INFERIOR') AS tipo_outlier
FROM silver WHERE tipo IS NOT NULL WINDOW peers AS (PARTITION BY tipo)
QUALIFY abs(importe - media) > 3 * desviacion AND min(importe) OVER peers < max(importe) OVER peers"""


def outliers_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-sigma clipping until convergence and return each outlier with the pass that removed it."""
    outliers_df = outliers.iterated_outliers(silver(spark, data_dir))
    return outliers_df.select(
        "fila_id", "tipo_seguro", "importe_reclamado", "ronda", "media", "desviacion"
    )
