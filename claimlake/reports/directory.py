"""Registry of layer reports by name, grouped by input dataset."""

from functools import partial

from claimlake.reports import (
    approximate,
    bronze,
    gold,
    outliers,
    quality,
    silver,
    timelines,
)

# Input: the bronze table of a run.
BRONZE_REPORTS = {"quality-summary": quality.file_summary}

# Input: unvalidated records from claim files or a bronze table, as returned by `claim_json.parse_typed_lines`.
RAW_FILE_REPORTS = {
    "overview": bronze.overview,
    "state-counts": bronze.state_counts,
    "bad-type": bronze.bad_type,
    "suspect-provider": bronze.suspect_provider,
    "bad-amount": bronze.bad_amount,
    "error-rate": partial(bronze.error_rate, batch="fichero"),
}

# Input: a lake snapshot at any version.
LAKE_REPORTS = {
    "amount-by-year": silver.amount_by_year,
    "seasonality": silver.seasonality,
    "active-providers": silver.active_providers,
    "amount-segments": silver.amount_segments,
    "band-disagreements": silver.band_disagreements,
    "kpi-by-type": gold.kpi_by_type,
    "yearly-change": gold.yearly_change,
    "provider-rank": gold.provider_rank,
    "high-impact-claims": outliers.high_impact_claims,
}

# Input: a lake snapshot and a `Catalog`.
LAKE_AND_CATALOG_REPORTS = {"provider-integrity": silver.provider_integrity}

# Input: the silver model built from a lake snapshot.
SILVER_REPORTS = {
    "top-providers": gold.top_providers,
    "seasonal-index": gold.seasonal_index,
    "rollup": gold.rollup,
    "daily-cost": timelines.daily_cost,
    "repeat-claims": timelines.repeat_claims,
    "amount-statistics": outliers.amount_statistics,
    "amount-outliers": outliers.amount_outliers,
    "iterated-outliers": outliers.iterated_outliers,
    "approximate-monthly-kpis": approximate.monthly_kpis,
}


def get_report_descriptions() -> dict[str, str]:
    """Map each report name to the first line of its docstring."""
    all_reports = (
        BRONZE_REPORTS
        | RAW_FILE_REPORTS
        | LAKE_REPORTS
        | LAKE_AND_CATALOG_REPORTS
        | SILVER_REPORTS
    )
    return {
        name: getattr(report, "func", report).__doc__.splitlines()[0]
        for name, report in all_reports.items()
    }
