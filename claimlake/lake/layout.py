"""Schema, partitioning and derived columns of the claims lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import bands
from claimlake.functions.text import empty_as_null
from claimlake.schemas import CLAIM_SCHEMA, CLAIM_FIELDS
from claimlake.sources.versioned import VersionedTable

PARTITION_BY = ("tipo_seguro", "anio_accidente")
ADDED_COLUMNS = ("anio_accidente", "rango_importe")
LAKE_SCHEMA = f"origen string, origen_id bigint, oficina_id bigint, {CLAIM_SCHEMA}, anio_accidente string, rango_importe string"

# Maps each source ID column to the row's origin (origen). Rows from claim files have no ID and use the default.
_ORIGIN_BY_ID_COLUMN = {
    "fila_id": "archivo",
    "cambio_id": "correccion",
    "registro_id": "registro",
}
_DEFAULT_ORIGIN = "fichero"


def open_lake(spark: SparkSession, path: str) -> VersionedTable:
    """Return a handle to the lake table at ``path``, which need not exist yet."""
    return VersionedTable(spark, path, PARTITION_BY)


def accident_year(accident_date: Column) -> Column:
    """Return the first four characters of the date without validating it, or 'unknown' if it is null."""
    return F.coalesce(F.substring(accident_date, 1, 4), F.lit("unknown"))


def with_year_and_range(claims: DataFrame) -> DataFrame:
    """Add anio_accidente and rango_importe."""
    year = accident_year(F.col("fecha_accidente"))
    amount_range = bands.lake_range(F.col("importe_reclamado"))
    return claims.withColumns({"anio_accidente": year, "rango_importe": amount_range})


def lake_rows(claims: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert claims to the lake schema, adding their origin and keeping any ``extra_columns``.

    An empty insurance type or date becomes null, because an empty string cannot name a partition directory.
    """
    id_columns = [name for name in _ORIGIN_BY_ID_COLUMN if name in claims.columns]
    normalised_df = claims.withColumns(
        {
            "origen": F.coalesce(
                *[
                    F.when(F.col(name).isNotNull(), _ORIGIN_BY_ID_COLUMN[name])
                    for name in id_columns
                ],
                F.lit(_DEFAULT_ORIGIN),
            ),
            "origen_id": F.coalesce(*id_columns, F.lit(None).cast("bigint")),
            "tipo_seguro": empty_as_null(F.col("tipo_seguro")),
            "fecha_accidente": empty_as_null(F.col("fecha_accidente")),
        }
    )
    return with_year_and_range(
        normalised_df.select(
            "origen", "origen_id", "oficina_id", *CLAIM_FIELDS, *extra_columns
        )
    )
