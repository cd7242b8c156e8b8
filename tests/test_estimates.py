"""Test that approximate KPIs stay within their error bounds and that models generalise to held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.learning import anomalies, forecast
from claimlake.learning.expected_amount import ExpectedAmountModel
from claimlake.models.silver import build_silver_claims
from claimlake.plans import estimates, inputs
from claimlake.sources.tables import read_table
from claimlake.sources.versioned import VersionedTable
from tests import odd_tables
from tests.brute_force import group_rows, silver_rows
from tests.odd_tables import (
    make_accepted_row,
    make_table_df,
    make_timestamp,
    make_national_id,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

CUTOFF = date(estimates.HELD_OUT_YEAR, 1, 1)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def realistic_dir(request, test_data) -> str:
    return str(test_data / request.param)


@pytest.fixture(params=["large", "odd", "huge", "empty"])
def any_dir(request, test_data) -> str:
    return (
        str(test_data / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def is_close_count(estimate: int, values) -> bool:
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_close_quantile(
    estimate: float, claims: list[dict], quantile: float, tolerance: float
) -> bool:
    amounts = np.array([row["importe_reclamado"] for row in claims])
    return (amounts < estimate).mean() <= quantile + tolerance and (
        amounts > estimate
    ).mean() <= 1 - quantile + tolerance


def provider_and_type(row: dict) -> tuple:
    return row["codigo_proveedor"], row["tipo_seguro"]


def test_monthly_kpis(spark, any_dir):
    def month_and_type(row):
        return row["fecha_accidente"] and row["fecha_accidente"][:7], row["tipo_seguro"]

    groups = group_rows(silver_rows(any_dir), month_and_type)
    actual = collect_rows(estimates.approx_monthly_kpis(spark, any_dir))
    assert len(actual) == len(groups)
    for row in actual:
        claims = groups[row["anio_mes"], row["tipo_seguro"]]
        assert row["num_siniestros"] == len(claims)
        assert row["importe_total"] == pytest.approx(
            sum(claim["importe_reclamado"] for claim in claims)
        )
        assert is_close_quantile(row["mediana_aprox"], claims, 0.5, 0.01)
        assert is_close_count(
            row["proveedores_aprox"], (claim["codigo_proveedor"] for claim in claims)
        )


def test_distinct_insured(spark, any_dir):
    claimants_by_group = {}
    for row in silver_rows(any_dir):
        if row["dia"] and row["dni_asegurado"] is not None:
            for period in (
                row["fecha_accidente"][:7],
                row["fecha_accidente"][:4],
                "TOTAL",
            ):
                claimants_by_group.setdefault((row["tipo_seguro"], period), []).append(
                    row["dni_asegurado"]
                )
    actual = collect_rows(estimates.approx_distinct_insured(spark, any_dir))
    assert len(actual) == len(claimants_by_group)
    for row in actual:
        claimants = claimants_by_group[row["tipo_seguro"], row["periodo"]]
        assert row["siniestros"] == len(claimants)
        assert is_close_count(row["asegurados_aprox"], claimants)


def test_provider_quantiles(spark, any_dir):
    groups = group_rows(silver_rows(any_dir), provider_and_type)
    actual = collect_rows(estimates.approx_provider_quantiles(spark, any_dir))
    assert sorted(map(provider_and_type, actual)) == sorted(
        map(provider_and_type, read_table_rows(any_dir, "providers"))
    )
    for row in actual:
        claims, values = groups.get(provider_and_type(row), []), [
            row["p50"],
            row["p90"],
            row["p99"],
        ]
        assert row["siniestros"] == len(claims)
        if claims:
            assert values == sorted(values)
            assert all(
                is_close_quantile(value, claims, q, 0.005)
                for value, q in zip(values, (0.5, 0.9, 0.99))
            )
        else:
            assert values == [None] * 3


def test_expected_amount_model_beats_provider_mean_on_holdout(spark, realistic_dir):
    dated = [
        row | {"log": math.log(row["importe_reclamado"])}
        for row in silver_rows(realistic_dir)
        if row["dia"]
    ]
    training = [row for row in dated if row["dia"] < CUTOFF]
    holdout = [row for row in dated if row["dia"] >= CUTOFF]
    means = {
        key: fmean(row["log"] for row in rows)
        for key, rows in group_rows(training, provider_and_type).items()
    }
    global_mean = fmean(row["log"] for row in training)
    baseline_mae = fmean(
        abs(means.get(provider_and_type(row), global_mean) - row["log"])
        for row in holdout
    )

    scored = collect_rows(estimates.expected_amount_model(spark, realistic_dir))
    predictions = {row["fila_id"]: row["importe_esperado"] for row in scored}

    assert predictions.keys() == {row["fila_id"] for row in holdout}
    assert (
        fmean(
            abs(math.log(predictions[row["fila_id"]]) - row["log"]) for row in holdout
        )
        < baseline_mae
    )


def test_every_holdout_claim_gets_positive_finite_expected_amount(spark, any_dir):
    actual = collect_rows(estimates.expected_amount_model(spark, any_dir))
    assert len(actual) == sum(
        1 for row in silver_rows(any_dir) if row["dia"] and row["dia"] >= CUTOFF
    )
    assert all(0 < row["importe_esperado"] < math.inf for row in actual)


def test_saved_model_scores_unseen_categories_and_untrained_model_returns_null(
    spark, tmp_path
):
    training = [
        make_accepted_row(row_id, fecha_accidente="2024-05-01", importe_reclamado=100.0)
        for row_id in range(3)
    ]
    holdout = [
        make_accepted_row(5),
        make_accepted_row(6, tipo_seguro="NUEVO"),
        make_accepted_row(7, tipo_seguro=None, codigo_proveedor=None),
    ]
    claims = build_silver_claims(make_table_df(spark, "claims_accepted", holdout))
    table = VersionedTable(spark, tmp_path)
    ExpectedAmountModel.fit(
        build_silver_claims(
            make_table_df(spark, "claims_accepted", training + holdout)
        ),
        CUTOFF,
    ).save(table)

    def predict(model) -> list:
        return [row["importe_esperado"] for row in collect_rows(model.score(claims))]

    assert predict(ExpectedAmountModel.load(table)) == pytest.approx([100.0] * 3)
    assert predict(ExpectedAmountModel.fit(claims, CUTOFF)) == [None] * 3


def monthly_counts(data_dir: str) -> Counter:
    return Counter(
        (row["tipo_seguro"], row["fecha_accidente"][:7])
        for row in silver_rows(data_dir)
        if row["dia"]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    counts = monthly_counts(realistic_dir)
    forecast_rows = collect_rows(
        estimates.monthly_volume_forecast(spark, realistic_dir)
    )
    prior_year_counts = [
        counts[row["tipo_seguro"], row["anio_mes"].replace("2025", "2024")]
        for row in forecast_rows
    ]
    forecast_error = sum(abs(row["previstos"] - row["reales"]) for row in forecast_rows)
    assert forecast_error < sum(
        abs(count - row["reales"])
        for count, row in zip(prior_year_counts, forecast_rows)
    )


def test_forecast_covers_every_type_and_month(spark, any_dir):
    counts = monthly_counts(any_dir)
    forecast_rows = collect_rows(estimates.monthly_volume_forecast(spark, any_dir))
    expected_keys = [
        (insurance_type, f"2025-{month:02d}")
        for insurance_type in odd_tables.MAX_AMOUNTS
        for month in range(1, 13)
    ]
    assert sorted(
        (row["tipo_seguro"], row["anio_mes"], row["reales"]) for row in forecast_rows
    ) == sorted((*key, counts[key]) for key in expected_keys)
    assert all(0 <= row["previstos"] < math.inf for row in forecast_rows)


def test_forecast_is_robust_to_historical_claim_spike(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    claims = inputs.read_accepted_claims(spark, data_dir)
    types = read_table(spark, data_dir, "insurance_types")
    claims_with_spike = claims.union(
        claims.withColumn("fecha_accidente", F.lit("2022-10-29"))
    )
    baseline, spike_forecast = (
        np.array(
            [
                row["previstos"]
                for row in collect_rows(forecast_df.orderBy("tipo_seguro", "anio_mes"))
            ]
        )
        for forecast_df in (
            forecast.forecast_monthly_volume(
                build_silver_claims(df), types, CUTOFF.year
            )
            for df in (claims, claims_with_spike)
        )
    )
    assert np.abs(spike_forecast - baseline).sum() < 0.03 * baseline.sum()


def test_forecast_uses_sixth_year_of_history_and_is_robust_to_outlier_dates(
    spark, test_data
):
    data_dir = str(test_data / "sf0.01")
    claims = inputs.read_accepted_claims(spark, data_dir)
    types = read_table(spark, data_dir, "insurance_types")
    sixth_year_claims = claims.filter("fecha_accidente LIKE '2021-%'").withColumn(
        "year", F.lit(2019)
    )
    outlier_claims = claims.filter("fecha_accidente LIKE '2021-01-%'").withColumn(
        "year", 1000 + F.col("fila_id") % 900
    )

    def forecast_with(extra_claims) -> np.ndarray:
        backdated = extra_claims.withColumn(
            "fecha_accidente", F.expr("year || substr(fecha_accidente, 5)")
        ).drop("year")
        forecast_df = forecast.forecast_monthly_volume(
            build_silver_claims(claims.union(backdated)), types, CUTOFF.year
        )
        return np.array(
            [
                row["previstos"]
                for row in collect_rows(forecast_df.orderBy("tipo_seguro", "anio_mes"))
            ]
        )

    baseline = forecast_with(sixth_year_claims.limit(0))
    assert (
        np.abs(forecast_with(sixth_year_claims) - baseline).sum()
        > 0.005 * baseline.sum()
    )
    assert (
        np.abs(forecast_with(outlier_claims) - baseline).sum() < 0.03 * baseline.sum()
    )


def test_late_claims_estimate_covers_every_month_with_reported_claims(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    as_of_date = date(CUTOFF.year, 12, 31)
    dated = [
        row
        for row in silver_rows(data_dir)
        if row["dia"] and row["tipo_seguro"] is not None
    ]
    reported = [
        row for row in dated if max(row["dia"], row["aceptado_en"].date()) <= as_of_date
    ]
    expected = Counter(
        (row["tipo_seguro"], row["dia"].replace(day=1)) for row in reported
    )
    actual = collect_rows(estimates.late_claims_estimate(spark, data_dir))
    assert {
        (row["tipo_seguro"], row["mes"]): row["siniestros"] for row in actual
    } == expected
    assert {1900, 2020} <= {month.year for _, month in expected}


def test_holdout_claims_do_not_leak_into_either_model(spark, sample_dir):
    claims = inputs.silver(spark, sample_dir)
    types = read_table(spark, sample_dir, "insurance_types")
    holdout = claims.filter(F.col("fecha_accidente") >= str(CUTOFF))
    inflated = claims.union(
        holdout.withColumn("importe_reclamado", F.col("importe_reclamado") * 9)
    )
    assert_same_rows(
        *(
            forecast.forecast_monthly_volume(df, types, CUTOFF.year).drop("reales")
            for df in (claims, inflated)
        )
    )
    assert_same_rows(
        *(ExpectedAmountModel.fit(df, CUTOFF).terms for df in (claims, inflated))
    )


def test_late_claims_estimate_is_close_to_final_counts(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    final_counts = Counter(
        row["dia"].replace(day=1)
        for row in silver_rows(data_dir)
        if row["dia"] and row["tipo_seguro"]
    )
    rows_by_month = group_rows(
        collect_rows(estimates.late_claims_estimate(spark, data_dir)),
        lambda row: row["mes"],
    )

    def sum_absolute_errors(column: str) -> float:
        return sum(
            abs(sum(row[column] for row in rows) - final_counts[month])
            for month, rows in rows_by_month.items()
        )

    assert (
        sum_absolute_errors("siniestros_finales")
        < sum_absolute_errors("siniestros") / 5
    )


def amount_band_shares(claims: list[dict]) -> list[float]:
    amounts = np.array([row["importe_reclamado"] for row in claims])
    return [
        (amounts < 1000).mean(),
        ((amounts >= 1000) & (amounts <= 5000)).mean(),
        (amounts > 5000).mean(),
    ]


def assert_sound_segments(spark, data_dir) -> None:
    approved_keys = set(map(provider_and_type, read_table_rows(data_dir, "providers")))
    claims_by_key = group_rows(silver_rows(data_dir), provider_and_type)
    groups = {
        key[0]: rows for key, rows in claims_by_key.items() if key in approved_keys
    }
    actual = collect_rows(estimates.provider_segments(spark, data_dir))
    assert {row["codigo_proveedor"]: row["siniestros"] for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    if not actual:
        return
    points = np.array(
        [[row["cuota_bajo"], row["cuota_medio"], row["cuota_alto"]] for row in actual]
    )
    assert points == pytest.approx(
        np.array(
            [amount_band_shares(groups[row["codigo_proveedor"]]) for row in actual]
        )
    )
    labels = np.array([row["segmento"] for row in actual])
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2 + 1e-12


def test_segments_converge_and_explain_band_share_variance(spark, realistic_dir):
    assert_sound_segments(spark, realistic_dir)


def test_segments_on_edge_case_tables(spark, any_dir):
    assert_sound_segments(spark, any_dir)


@pytest.mark.parametrize(
    "amounts", [[500.0] * 5, [500.0, 500.0, 500.0, 2000.0, 9000.0]]
)
def test_segment_count_does_not_exceed_distinct_feature_vectors(
    spark, tmp_path, amounts
):
    rows = [
        make_accepted_row(n, codigo_proveedor=f"TALLER_00{n}", importe_reclamado=a)
        for n, a in enumerate(amounts, start=1)
    ]
    assert_sound_segments(
        spark, odd_tables.write_data_dir(tmp_path, {"claims_accepted": rows})
    )


def test_every_claim_gets_finite_anomaly_score(spark, any_dir):
    actual = collect_rows(
        estimates.claim_anomaly_scores(spark, any_dir).select("fila_id", "puntuacion")
    )
    claims = read_table_rows(any_dir, "claims_accepted")
    assert sorted(row["fila_id"] for row in actual) == sorted(
        row["fila_id"] for row in claims
    )
    assert all(0 <= row["puntuacion"] < math.inf for row in actual)


def test_injected_anomalies_rank_high_with_correct_main_factor(spark):
    rng = random.Random(8)

    def make_row(row_id: int, day_offset: int, delay: int = 15, **overrides) -> dict:
        date_fields = {
            "fecha_accidente": str(make_timestamp().date() + timedelta(day_offset)),
            "aceptado_en": make_timestamp(day_offset + delay),
        }
        return (
            make_accepted_row(
                row_id,
                importe_reclamado=1100.0,
                dni_asegurado=make_national_id(row_id),
                **date_fields,
            )
            | overrides
        )

    rows = [
        make_row(
            n,
            -rng.randrange(700),
            rng.randrange(3, 30),
            importe_reclamado=rng.lognormvariate(7, 0.5),
        )
        | {"codigo_proveedor": f"TALLER_00{rng.choice([1, 1, 2, 3])}"}
        for n in range(100, 4100)
    ]
    rows += [
        make_row(10 + n, -300 + 10 * n, dni_asegurado=make_national_id(4))
        for n in range(9)
    ]
    anomalies_by_factor = {
        "importe": make_row(1, -50, importe_reclamado=900000.0),
        "proveedor": make_row(2, -50, codigo_proveedor="HOSP_001"),
        "demora": make_row(3, -900, delay=890),
        "historial": make_row(4, -50),
    }
    multi_factor_anomaly = make_row(
        5,
        -40,
        800,
        importe_reclamado=8e5,
        codigo_proveedor="X",
        dni_asegurado=make_national_id(4),
    )

    scores = anomalies.anomaly_scores(
        make_table_df(
            spark,
            "claims_accepted",
            [*rows, *anomalies_by_factor.values(), multi_factor_anomaly],
        )
    )

    ranking = collect_rows(scores.orderBy(F.desc("puntuacion")).limit(len(rows) // 50))
    assert ranking[0]["fila_id"] == 5
    main_factors = {row["fila_id"]: row["factor_principal"] for row in ranking}
    assert {
        main_factors.get(row["fila_id"]): row for row in anomalies_by_factor.values()
    } == anomalies_by_factor
