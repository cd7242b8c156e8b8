"""Test that cost reports include every finite amount, however large. Expected values use exact fractions."""

import statistics
from fractions import Fraction

import pytest

from claimlake.plans import gold
from tests import odd_tables
from tests.odd_tables import make_accepted_row
from tests.support import collect_rows


@pytest.mark.parametrize(
    "vast", [[1e26, 1e30], [9.9e25] * 12, [1.5e308]], ids=["beyond", "many", "greatest"]
)
def test_cost_reports_handle_large_amounts_without_overflow(spark, tmp_path, vast):
    baseline_fields = {
        "importe_reclamado": 100.0,
        "fecha_accidente": "2024-01-01",
        "codigo_proveedor": "USUAL",
    }
    rows = [make_accepted_row(i, **baseline_fields) for i in range(200)]
    rows += [
        make_accepted_row(200 + i, importe_reclamado=amount)
        for i, amount in enumerate(vast)
    ]
    data_dir = odd_tables.write_data_dir(tmp_path, {"claims_accepted": rows})
    amounts = [100.0] * 200 + vast
    total = float(sum(map(Fraction, vast)))

    def collect_metrics(report, *columns: str) -> list:
        return [
            row[column]
            for row in collect_rows(report(spark, data_dir).orderBy(columns[0]))
            for column in columns
        ]

    def approx_values(*values):
        return [value and pytest.approx(value, rel=1e-12) for value in values]

    mean = statistics.mean(amounts)
    assert collect_metrics(
        gold.gold_kpi_by_type, "total_coste", "coste_medio", "pct_sobre_total"
    ) == approx_values(total, mean, 100)
    yearly_metrics = collect_metrics(
        gold.gold_yearly_change, "coste_total", "variacion_pct_anual"
    )
    assert yearly_metrics == approx_values(2e4, None, total, total / 200)
    assert collect_metrics(
        gold.gold_provider_rank, "ranking_por_tipo", "coste_total"
    ) == approx_values(1, total, 2, 2e4)
    assert collect_metrics(
        gold.top_providers_by_cost, "puesto", "importe_total"
    ) == approx_values(1, total, 2, 2e4)
    assert collect_metrics(
        gold.seasonal_index, "importe_total", "indice_importe"
    ) == approx_values(2e4, 0, total, 100)
    expected_high_impact = [max(vast), mean, statistics.stdev(amounts)] * vast.count(
        max(vast)
    )
    assert collect_metrics(
        gold.gold_high_impact_claims, "importe_reclamado", "media_tipo", "stddev_tipo"
    ) == approx_values(*expected_high_impact)


def test_provider_rank_keeps_cent_precision_when_large_amounts_tie_or_cancel(
    spark, tmp_path
):
    amounts_by_provider = {
        "A": [1e30, 0.01],
        "B": [1e30, 0.02],
        "C": [1e30, -1e30, 5.0],
        "D": [None],
    }
    pairs = [
        (code, amount)
        for code, amounts in amounts_by_provider.items()
        for amount in amounts
    ]
    rows = [
        make_accepted_row(i, codigo_proveedor=code, importe_reclamado=amount)
        for i, (code, amount) in enumerate(pairs)
    ]
    ranked_rows = collect_rows(
        gold.gold_provider_rank(
            spark, odd_tables.write_data_dir(tmp_path, {"claims_accepted": rows})
        )
    )
    actual = [
        (row["codigo_proveedor"], row["coste_total"], row["ranking_por_tipo"])
        for row in ranked_rows
    ]
    assert actual == [("B", 1e30, 1), ("A", 1e30, 2), ("C", 5.0, 3), ("D", None, 4)]
