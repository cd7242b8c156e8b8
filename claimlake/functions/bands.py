"""Amount bands. The four business schemes differ in how they handle the 5000 boundary and missing amounts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claims above this amount are flagged and raise an alert.
HIGH_AMOUNT = 10000


@dataclass(frozen=True)
class Band:
    """An amount range with upper bound ``limit``, inclusive if ``closed``. Earlier bands take precedence."""

    label: str
    limit: float
    closed: bool = False


@dataclass(frozen=True)
class BandingScheme:
    """Bands in ascending order. Larger amounts map to ``top``; null and NaN map to ``missing``, or ``top`` if unset."""

    bands: tuple[Band, ...]
    top: str
    missing: str | None = None

    def __call__(self, amount: Column) -> Column:
        label = F.when(amount.isNull() | F.isnan(amount), self.missing or self.top)
        for band in self.bands:
            label = label.when(
                amount <= band.limit if band.closed else amount < band.limit, band.label
            )
        return label.otherwise(self.top)

    def sql(self, amount: str) -> str:
        """Return the scheme as a SQL CASE expression."""
        cases = [
            f"WHEN {amount} IS NULL OR isnan({amount}) THEN '{self.missing or self.top}'"
        ]
        for band in self.bands:
            cases.append(
                f"WHEN {amount} {'<=' if band.closed else '<'} {band.limit} THEN '{band.label}'"
            )
        return f"CASE {' '.join(cases)} ELSE '{self.top}' END"


# Labels and boundaries, in euros, for the lake column, ad-hoc reports, the silver table and the segment report.
lake_range = BandingScheme((Band("bajo", 1000), Band("medio", 5000)), top="alto")
report_category = BandingScheme((Band("BAJO", 1000), Band("MEDIO", 5000)), top="ALTO")
silver_category = BandingScheme(
    (Band("BAJO", 1000), Band("MEDIO", 5000, closed=True)),
    top="ALTO",
    missing="SIN_CLASIFICAR",
)
segment = BandingScheme(
    (
        Band("BAJO (<1k)", 1000),
        Band("MEDIO (1k-5k)", 5000, closed=True),
        Band("ALTO (5k-20k)", 20000, closed=True),
    ),
    top="MUY ALTO (>20k)",
)
