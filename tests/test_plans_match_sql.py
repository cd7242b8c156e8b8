"""Compare plans with their reference SQL on sample, edge-case and empty tables, and with the large-data config."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimlake.plans.directory import discover_plans, get_reference_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    settings,
    query_duckdb,
)

PLANS = discover_plans()
DATASETS = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "huge": ("odd_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=DATASETS)
def outcomes(request, spark):
    """Return the data directory and a future holding each selected plan's result.

    Plans run concurrently because small queries spend most of their time waiting.
    """
    fixture_name, session_conf = DATASETS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    selected_plans = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]

    def run_plan(name: str) -> list[dict]:
        return collect_rows(PLANS[name](spark, data_dir))

    with settings(spark, session_conf), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_plan, name) for name in selected_plans}


@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if get_reference_sql(plan)]
)
def test_plan_matches_reference_sql(outcomes, name):
    data_dir, futures_by_plan = outcomes
    assert_same_rows(
        futures_by_plan[name].result(),
        query_duckdb(data_dir, get_reference_sql(PLANS[name])),
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("silver_amount_by_year", "anio DESC NULLS LAST, tipo_seguro NULLS FIRST"),
        ("silver_seasonality", "mes NULLS FIRST, tipo_seguro NULLS FIRST"),
        (
            "silver_active_providers",
            "tipo_seguro NULLS FIRST, siniestros_gestionados DESC",
        ),
        ("silver_amount_segments", "tipo_seguro NULLS FIRST, rango_importe"),
        ("gold_kpi_by_type", "total_coste DESC NULLS LAST"),
        ("gold_provider_rank", "tipo_seguro NULLS FIRST, ranking_por_tipo"),
        ("gold_high_impact_claims", "tipo_seguro NULLS FIRST, importe_reclamado DESC"),
        ("amount_outliers", "importe_reclamado DESC"),
    ],
)
def test_report_is_sorted(spark, sample_dir, name, order):
    sort_keys = [term.split()[0] for term in order.split(",")]
    expected = query_duckdb(
        sample_dir,
        f"SELECT {', '.join(sort_keys)} FROM ({get_reference_sql(PLANS[name])}) ORDER BY {order}",
    )
    assert collect_rows(PLANS[name](spark, sample_dir).select(*sort_keys)) == expected
