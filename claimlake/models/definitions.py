"""Model definitions: source tables, table and column descriptions, and data tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from claimlake.operators.expectations import AcceptedValues, NotNull, Suite, Unique
from claimlake.schemas import LINES_OF_BUSINESS

SILVER = "silver_siniestros"
MONTHLY = "gold_kpi_mensual"
PROVIDERS = "gold_top_proveedores"


@dataclass(frozen=True)
class ModelDescription:
    """A model's source table, summary and descriptions of selected ``columns``."""

    source: str
    summary: str
    columns: Mapping[str, str]


# Data dictionary, in business terminology.
MODEL_DESCRIPTIONS = {
    SILVER: ModelDescription(
        "lago",
        "Datos limpios y enriquecidos",
        {
            "siniestro_id": "Identificador único del siniestro",
            "importe_reclamado": "Importe reclamado en euros",
            "tipo_seguro_normalizado": "Tipo de seguro normalizado (HOGAR/COCHE/SALUD)",
            "categoria_importe": "Categoría del importe (BAJO/MEDIO/ALTO)",
        },
    ),
    MONTHLY: ModelDescription(
        SILVER,
        "KPIs agregados mensuales por tipo de seguro",
        {
            "anio_mes": "Año-mes en formato YYYY-MM",
            "num_siniestros": "Número total de siniestros",
        },
    ),
    PROVIDERS: ModelDescription(
        SILVER,
        "Ranking de proveedores por siniestralidad",
        {"codigo_proveedor": "Código del proveedor"},
    ),
}


def build_data_tests(lines_of_business: Sequence[str] = LINES_OF_BUSINESS) -> Suite:
    """Build the data tests for each model, with ``lines_of_business`` as the accepted insurance types."""
    return {
        SILVER: (
            Unique("siniestro_id"),
            NotNull("siniestro_id"),
            NotNull("importe_reclamado"),
            AcceptedValues(
                "tipo_seguro_normalizado",
                tuple(line.strip(" ").upper() for line in lines_of_business),
            ),
            AcceptedValues("categoria_importe", ("BAJO", "MEDIO", "ALTO")),
        ),
        MONTHLY: (NotNull("anio_mes"), NotNull("num_siniestros")),
        PROVIDERS: (NotNull("codigo_proveedor"),),
    }
