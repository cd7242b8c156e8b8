"""Build, refresh, reconcile, document and test the stored model tables."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.lake.layout import LAKE_SCHEMA
from claimlake.models import gold
from claimlake.models.definitions import (
    MODEL_DESCRIPTIONS,
    MONTHLY,
    PROVIDERS,
    SILVER,
    build_data_tests,
)
from claimlake.models.refresh import refresh_kpis
from claimlake.models.silver import build_silver_claims
from claimlake.operators import expectations
from claimlake.schemas import LINES_OF_BUSINESS
from claimlake.session import BALANCED_SCAN_CONF, run_concurrently, default_settings
from claimlake.sources.scratch import releases_scratch
from claimlake.sources.versioned import VersionedTable

TEST_REPORT = "informe_pruebas"
CATALOGUE = "catalogo"

# Commit metadata keys for each model: the lake version it reflects, its source table and its description.
_LAKE_VERSION = "lake_version"
_SOURCE = "source"
_SUMMARY = "summary"

# SQL expressions for the claim count and amount that one row of each table represents.
_MEASURES = {
    SILVER: ("1L", "importe_reclamado"),
    MONTHLY: ("num_siniestros", "importe_total"),
    PROVIDERS: ("total_siniestros", "importe_total"),
}


class Warehouse:
    """A directory of model tables. Overwrites are atomic, so an interrupted run leaves the previous version readable.

    ``lines_of_business`` lists the insurance types that the data tests accept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lines_of_business: Sequence[str] = LINES_OF_BUSINESS,
    ):
        self.spark = spark
        self.path = str(path)
        self._tests = build_data_tests(lines_of_business)

    def table(self, name: str) -> VersionedTable:
        """Return the versioned table for a model."""
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a model."""
        return self.table(name).read()

    def replace(
        self, name: str, rows: DataFrame, lake_version: int | None = None
    ) -> DataFrame:
        """Overwrite table ``name`` with ``rows``, attaching any descriptions, and read back the new version."""
        table = self.table(name)
        commit_metadata = {_LAKE_VERSION: lake_version}
        if description := MODEL_DESCRIPTIONS.get(name):
            comments = {
                column: {"comment": text}
                for column, text in description.columns.items()
            }
            # A derived column would otherwise inherit the comment of its source column.
            empty_comment = {"comment": ""}
            rows = rows.select(
                [
                    rows[c].alias(c, metadata=comments.get(c, empty_comment))
                    for c in rows.columns
                ]
            )
            commit_metadata |= {
                _SOURCE: description.source,
                _SUMMARY: description.summary,
            }
        return table.read(
            table.overwrite(rows, new_schema=True, marks=commit_metadata).version
        )

    def build(self, lake: VersionedTable) -> None:
        """Build silver from the lake, then gold from silver."""
        self.build_silver(lake)
        self.build_gold()

    def build_silver(self, lake: VersionedTable) -> None:
        """Build the silver table, which is empty if the lake has no commits."""
        if commit := lake.latest():
            with default_settings(self.spark, BALANCED_SCAN_CONF):
                self.replace(
                    SILVER,
                    build_silver_claims(lake.read(commit.version)),
                    commit.version,
                )
        else:
            self.replace(
                SILVER, build_silver_claims(self.spark.createDataFrame([], LAKE_SCHEMA))
            )

    @releases_scratch
    def build_gold(self) -> None:
        """Build both gold tables from the stored silver table."""
        commit = self.table(SILVER).commit_of()
        silver = self.table(SILVER).read(commit.version)
        lake_version = commit.marks[_LAKE_VERSION]
        run_concurrently(
            self.spark,
            lambda: self.replace(MONTHLY, gold.monthly_kpis(silver), lake_version),
            lambda: self.replace(PROVIDERS, gold.provider_kpis(silver), lake_version),
        )

    @releases_scratch
    def refresh_monthly(self, lake: VersionedTable) -> None:
        """Refresh the monthly KPIs to the current lake version, recomputing only the changed groups.

        This is a no-op if the table is up to date, and a full build if it was never built from the lake.
        """
        monthly = self.table(MONTHLY)
        new_version = lake.commit_of().version
        commit = monthly.latest()
        old_version = commit.marks.get(_LAKE_VERSION) if commit else None
        with default_settings(self.spark, BALANCED_SCAN_CONF):
            if old_version is None:
                self.replace(
                    MONTHLY,
                    gold.monthly_kpis(build_silver_claims(lake.read(new_version))),
                    new_version,
                )
            elif old_version != new_version:
                self.replace(
                    MONTHLY,
                    refresh_kpis(
                        monthly.read(commit.version), lake, old_version, new_version
                    ),
                    new_version,
                )

    def reconciliation(self) -> DataFrame:
        """Return each table's row count, claim count and total amount. The last two must match across tables."""
        totals = [
            self.read(name).selectExpr(
                f"'{name}' AS modelo",
                "count(*) AS filas",
                f"coalesce(sum({count_expr}), 0) AS siniestros",
                f"coalesce(sum({amount_expr}), 0) AS importe_total",
            )
            for name, (count_expr, amount_expr) in _MEASURES.items()
        ]
        return reduce(DataFrame.unionByName, totals)

    def write_catalogue(self) -> DataFrame:
        """Write and return the catalogue: source, row count, type, descriptions and data tests per model column."""
        commits = {name: self.table(name).commit_of() for name in MODEL_DESCRIPTIONS}
        entries = [
            {
                "modelo": name,
                "origen": commit.marks.get(_SOURCE, ""),
                "descripcion_modelo": commit.marks.get(_SUMMARY, ""),
                "filas": commit.rows,
                "columna": field.name,
                "tipo_dato": field.dataType.simpleString(),
                "descripcion": field.metadata.get("comment", ""),
                "pruebas": [
                    test.name for test in self._tests[name] if test.column == field.name
                ],
            }
            for name, commit in commits.items()
            for field in StructType.fromJson(commit.schema)
        ]
        return self.replace(
            CATALOGUE, self.spark.createDataFrame(pa.Table.from_pylist(entries))
        )

    def register_views(self) -> None:
        """Register each built model as a temporary view of the same name."""
        for name in (SILVER, MONTHLY, PROVIDERS):
            if self.table(name).latest():
                self.read(name).createOrReplaceTempView(name)

    def run_tests(self) -> DataFrame:
        """Run the data tests on the stored tables, then write and return the report."""
        return self.replace(
            TEST_REPORT,
            expectations.build_test_report(self._tested_tables(), self._tests),
        )

    def test_failures(self) -> DataFrame:
        """Return the values in the stored tables that fail a data test."""
        return expectations.find_failing_values(self._tested_tables(), self._tests)

    def _tested_tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self._tests}


def build_model_plans(claims: DataFrame) -> dict[str, DataFrame]:
    """Build the models lazily for testing before any write. The median and shares are omitted as no test needs them."""
    silver = build_silver_claims(claims)
    return {
        SILVER: silver,
        MONTHLY: gold.monthly_totals(silver),
        PROVIDERS: gold.provider_totals(silver),
    }
