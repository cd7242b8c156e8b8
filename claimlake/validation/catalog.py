"""Reference data for claim validation: lines of business, their amount caps, and approved providers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimlake.operators.skew import join_lookup
from claimlake.schemas import LINES_OF_BUSINESS
from claimlake.sources.tables import read_table

# Maps each line of business to its maximum claim amount in euros and its approved providers.
STANDARD_CATALOG = {
    "HOGAR": (50000, ("HOGAR_REPAR_001", "HOGAR_REPAR_002")),
    "COCHE": (30000, ("TALLER_001", "TALLER_002")),
    "SALUD": (100000, ("HOSP_001", "HOSP_002", "CLINICA_001")),
}


@dataclass(frozen=True)
class Catalog:
    """Duplicate-free lookup tables: ``types`` (tipo_seguro, importe_maximo), ``providers`` (codigo_proveedor, tipo_seguro)."""

    types: DataFrame
    providers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Load the catalog from the ``insurance_types`` and ``providers`` tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "insurance_types"),
            read_table(spark, data_dir, "providers"),
        )

    @classmethod
    def standard(cls, spark: SparkSession) -> Catalog:
        """Return the built-in catalog, for deployments without their own reference tables."""
        types = [
            {"tipo_seguro": insurance_type, "importe_maximo": float(cap)}
            for insurance_type, (cap, _) in STANDARD_CATALOG.items()
        ]
        providers = [
            {"codigo_proveedor": code, "tipo_seguro": insurance_type}
            for insurance_type, (_, codes) in STANDARD_CATALOG.items()
            for code in codes
        ]
        return cls(
            *(
                spark.createDataFrame(pa.Table.from_pylist(rows))
                for rows in (types, providers)
            )
        )

    @cached_property
    def lines_of_business(self) -> tuple[str, ...]:
        """The catalog's few insurance types: standard types in their declared order, then any others sorted by name."""
        names = {name for (name,) in self.types.select("tipo_seguro").collect()} - {
            None
        }
        return (
            *(name for name in LINES_OF_BUSINESS if name in names),
            *sorted(names - set(LINES_OF_BUSINESS)),
        )

    def look_up(self, claims: DataFrame) -> DataFrame:
        """Add ``_cap`` (null for an unknown type) and ``_approved`` (null unless the provider is approved for the type)."""
        caps = self.types.selectExpr("tipo_seguro", "importe_maximo AS _cap")
        approved_providers = self.providers.selectExpr(
            "codigo_proveedor", "tipo_seguro", "true AS _approved"
        )
        claims_with_caps = join_lookup(claims, caps, ["tipo_seguro"], "left")
        return join_lookup(
            claims_with_caps,
            approved_providers,
            ["codigo_proveedor", "tipo_seguro"],
            "left",
        )
