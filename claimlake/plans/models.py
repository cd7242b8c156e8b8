"""Plans that build, refresh and test the silver and gold tables stored under ``modelos``."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.lake.jobs import merge_corrections
from claimlake.models import gold, warehouse
from claimlake.models.definitions import build_data_tests
from claimlake.models.warehouse import Warehouse, build_model_plans
from claimlake.operators import expectations
from claimlake.plans.inputs import (
    CLAIM_FIELDS_SQL,
    LAKE_CTE,
    LAKE_AMOUNT_BAND_SQL,
    MERGED_LAKE_CTES,
    SILVER_CTE,
    read_accepted_claims,
    build_accepted_claims_lake,
    hundredths_sql,
    resolve_output_folder,
    silver,
)
from claimlake.sources.scratch import releases_scratch
from claimlake.sources.tables import read_table


def silver_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver table of the accepted claims."""
    return _get_warehouse(spark, output_dir).replace(
        warehouse.SILVER, silver(spark, data_dir)
    )


SILVER_MODEL_SQL = f"""WITH {SILVER_CTE}
SELECT fila_id, oficina_id, {CLAIM_FIELDS_SQL}, anio_accidente, {LAKE_AMOUNT_BAND_SQL} AS rango_importe,
    if(importe = 5000, 'MEDIO', upper(rango_importe)) AS categoria_importe, mes_accidente, anio_mes,
    importe > 10000 AS es_importe_alto, tipo AS tipo_seguro_normalizado
FROM silver"""


@releases_scratch
def gold_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gold table of monthly KPIs per insurance type, with the exact median."""
    return _get_warehouse(spark, output_dir).replace(
        warehouse.MONTHLY, gold.monthly_kpis(silver(spark, data_dir))
    )


GOLD_MONTHLY_KPIS_SQL = f"""WITH {SILVER_CTE}
SELECT anio_mes, tipo AS tipo_seguro, mes_accidente, count(*) AS num_siniestros, sum(importe) AS importe_total,
    avg(importe) AS importe_promedio, min(importe) AS importe_minimo, max(importe) AS importe_maximo,
    median(importe) AS mediana_importe, count(*) FILTER (importe > 5000) AS siniestros_alto,
    count(*) FILTER (importe BETWEEN 1000 AND 5000) AS siniestros_medio,
    count(*) FILTER (importe < 1000) AS siniestros_bajo, count(*) FILTER (importe > 10000) AS siniestros_mas_10k,
    count(DISTINCT codigo_proveedor) AS proveedores_distintos
FROM silver GROUP BY ALL"""


@releases_scratch
def gold_provider_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gold table of KPIs per provider and insurance type."""
    return _get_warehouse(spark, output_dir).replace(
        warehouse.PROVIDERS, gold.provider_kpis(silver(spark, data_dir))
    )


GOLD_PROVIDER_KPIS_SQL = f"""WITH {SILVER_CTE}
SELECT codigo_proveedor, tipo AS tipo_seguro, count(*) AS total_siniestros, sum(importe) AS importe_total,
    avg(importe) AS importe_promedio, max(importe) AS importe_maximo, count(DISTINCT anio_mes) AS meses_con_siniestros,
    min(fecha_accidente) AS primer_siniestro, max(fecha_accidente) AS ultimo_siniestro,
    {hundredths_sql("10000 * count(*)", "sum(count(*)) OVER (PARTITION BY tipo)")} AS porcentaje_tipo_seguro
FROM silver GROUP BY codigo_proveedor, tipo"""


def build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lake, build silver from it and gold from silver, and return a reconciliation of the three tables."""
    folder = resolve_output_folder(spark, output_dir)
    models = _get_warehouse(spark, folder)
    models.build(build_accepted_claims_lake(spark, data_dir, folder))
    return models.reconciliation()


BUILD_MODELS_SQL = f"""WITH {LAKE_CTE}, {SILVER_CTE.replace("claims_accepted", "lake")},
sizes AS (
    SELECT 'silver_siniestros' AS modelo, count(*) AS filas FROM silver
    UNION ALL SELECT 'gold_kpi_mensual', count(*) FROM (SELECT DISTINCT tipo, anio_mes FROM silver)
    UNION ALL SELECT 'gold_top_proveedores', count(*) FROM (SELECT DISTINCT tipo, codigo_proveedor FROM silver)
)
SELECT *, (SELECT count(*) FROM silver) AS siniestros, (SELECT coalesce(sum(importe), 0) FROM silver) AS importe_total
FROM sizes"""


def model_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the models, write their catalog and return the data dictionary for the documented columns."""
    folder = resolve_output_folder(spark, output_dir)
    models = _get_warehouse(spark, folder)
    models.build(build_accepted_claims_lake(spark, data_dir, folder))
    documented_df = models.write_catalogue().filter("descripcion != ''")
    return documented_df.select(
        "modelo", "columna", "descripcion_modelo", "descripcion", "tipo_dato", "filas"
    )


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail each data test so they can be fixed at the source."""
    return expectations.find_failing_values(
        build_model_plans(read_accepted_claims(spark, data_dir)), build_data_tests()
    )


MODEL_TEST_FAILURES_SQL = f"""WITH {SILVER_CTE}
SELECT 'silver_siniestros' AS modelo, 'siniestro_id' AS columna, 'unique' AS prueba, siniestro_id::VARCHAR AS valor,
    count(*) AS filas
FROM silver GROUP BY siniestro_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_siniestros', 'tipo_seguro_normalizado', 'accepted_values', tipo, count(*)
FROM silver WHERE tipo NOT IN ('HOGAR', 'COCHE', 'SALUD') GROUP BY tipo
UNION ALL
SELECT 'gold_kpi_mensual', 'anio_mes', 'not_null', NULL, count(*)
FROM (SELECT DISTINCT tipo FROM silver WHERE anio_mes IS NULL) HAVING count(*) > 0
UNION ALL
SELECT 'gold_top_proveedores', 'codigo_proveedor', 'not_null', NULL, count(*)
FROM (SELECT DISTINCT tipo FROM silver WHERE codigo_proveedor IS NULL) HAVING count(*) > 0"""


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the uniqueness, not-null and accepted-values tests on the silver and gold models."""
    return expectations.build_test_report(
        build_model_plans(read_accepted_claims(spark, data_dir)), build_data_tests()
    )


MODEL_TESTS_SQL = f"""WITH tests (modelo, columna, prueba) AS (
    VALUES ('silver_siniestros', 'siniestro_id', 'unique'), ('silver_siniestros', 'siniestro_id', 'not_null'),
        ('silver_siniestros', 'importe_reclamado', 'not_null'),
        ('silver_siniestros', 'tipo_seguro_normalizado', 'accepted_values'),
        ('silver_siniestros', 'categoria_importe', 'accepted_values'),
        ('gold_kpi_mensual', 'anio_mes', 'not_null'), ('gold_kpi_mensual', 'num_siniestros', 'not_null'),
        ('gold_top_proveedores', 'codigo_proveedor', 'not_null')
)
SELECT modelo, columna, prueba, if(prueba = 'not_null', coalesce(max(filas), 0), count(filas)) AS fallos,
    fallos = 0 AS superada
FROM tests LEFT JOIN ({MODEL_TEST_FAILURES_SQL}) USING (modelo, columna, prueba) GROUP BY 1, 2, 3"""


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly KPIs, merge the corrections into the lake and recompute only the affected groups."""
    folder = resolve_output_folder(spark, output_dir)
    lake = build_accepted_claims_lake(spark, data_dir, folder)
    models = _get_warehouse(spark, folder)
    models.refresh_monthly(lake)
    merge_corrections(read_table(spark, data_dir, "claim_corrections"), lake)
    models.refresh_monthly(lake)
    metric_cols = ("num_siniestros", "importe_total", "mediana_importe")
    return models.read(warehouse.MONTHLY).select(*gold.MONTH_AND_TYPE, *metric_cols)


GOLD_INCREMENTAL_REFRESH_SQL = f"""WITH {MERGED_LAKE_CTES}, {SILVER_CTE.replace("claims_accepted", "merged")}
SELECT anio_mes, tipo AS tipo_seguro, count(*) AS num_siniestros, sum(importe) AS importe_total,
    median(importe) AS mediana_importe
FROM silver GROUP BY ALL"""


def _get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, f"{resolve_output_folder(spark, output_dir)}/modelos")
