"""Tests for individual validation rules and validation job outputs."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from claimlake.full_run import Platform
from claimlake.plans import validation as plans
from claimlake.plans.inputs import read_landed_claims as landed_table
from claimlake.validation import jobs, metrics
from claimlake.validation.quarantine import read_quarantine
from claimlake.validation.rules import business_rule
from tests.odd_tables import INF, NAN, make_table_df, make_landed_row
from tests.support import (
    assert_same_rows,
    load_json_lines,
    collect_rows,
    measure_rows_read,
    read_table_rows,
)

# Synthetic values for each field, mapped to the expected error type (None if the value is valid).
FIELD_VALIDATION_CASES = [
    (
        "siniestro_id",
        {
            None: "int_type",
            9999: "greater_than_equal",
            100000: "less_than_equal",
            10000: None,
            99999: None,
        },
    ),
    (
        "fecha_accidente",
        {
            None: "datetime_type",
            "2026-12-05": "value_error",
            "2026-12-04T23:59:59.9": None,
            "2024-02-29 08:30": None,
        }
        | dict.fromkeys(
            ["", "2025-02-29", "2025-1-2", "1/2/2025"], "datetime_from_date_parsing"
        )
        | {"2025-03-01T10:00+02:00": "datetime_from_date_parsing"},
    ),
    (
        "tipo_seguro",
        {
            None: "string_type",
            "": "value_error",
            "coche": "value_error",
            "COCHE ": "value_error",
        },
    ),
    (
        "importe_reclamado",
        {None: "float_type", 0.0: "greater_than", NAN: "greater_than", 30000.0: None}
        | {30000.01: "value_error", INF: "value_error"},
    ),
    (
        "dni_asegurado",
        {
            None: "string_type",
            "12345678": "string_too_short",
            "12345678Z\n": "string_too_long",
        }
        | {"12345678A": "value_error", "１２３４５６７８Z": "value_error"},
    ),
    (
        "codigo_proveedor",
        {
            None: None,
            "": "value_error",
            "HOSP_001": "value_error",
            "INVALIDO": "value_error",
        },
    ),
]


def collect_validation_errors(
    spark, validator, *row_overrides: dict
) -> list[list[dict]]:
    claims_df = make_table_df(
        spark,
        "claims_raw",
        [
            make_landed_row(record_id, **overrides)
            for record_id, overrides in enumerate(row_overrides)
        ],
    )
    return [
        row["errores"]
        for row in collect_rows(
            validator.with_errors(validator.check(claims_df)).orderBy("registro_id")
        )
    ]


@pytest.mark.parametrize(
    ("field", "kinds"),
    FIELD_VALIDATION_CASES,
    ids=[field for field, _ in FIELD_VALIDATION_CASES],
)
def test_each_invalid_value_produces_only_the_expected_error(
    spark, validator, field, kinds
):
    errors_per_row = collect_validation_errors(
        spark, validator, *({field: value} for value in kinds)
    )
    actual = [
        [(error["loc"], error["type"]) for error in errors] for errors in errors_per_row
    ]
    assert actual == [
        [([field], error_type)] if error_type else [] for error_type in kinds.values()
    ]


def test_errors_follow_field_order_and_include_message_value_and_limit(
    spark, validator
):
    (errors,) = collect_validation_errors(
        spark,
        validator,
        {"dni_asegurado": "12345678A", "importe_reclamado": 6e4, "siniestro_id": 7},
    )
    assert [(error["msg"], error["input"], error["ctx"]) for error in errors] == [
        ("Input should be greater than or equal to 10000", "7", [("ge", "10000")]),
        (
            "Value error, Importe 60000.0€ excede el máximo para COCHE (30000€)",
            "60000.0",
            [("le", "30000")],
        ),
        ("Value error, Letra del DNI 'A' incorrecta. Debería ser Z", "12345678A", None),
    ]


def test_unknown_insurance_type_skips_amount_cap_and_provider_checks(spark, validator):
    (errors,) = collect_validation_errors(
        spark,
        validator,
        {"tipo_seguro": "OTRO", "importe_reclamado": INF, "codigo_proveedor": "X"},
    )
    assert [error["msg"] for error in errors] == [
        "Value error, Tipo de seguro 'OTRO' no válido. Debe ser ['HOGAR', 'COCHE', 'SALUD']"
    ]


def test_future_date_check_uses_as_of_date(spark, validator):
    backdated_validator = replace(validator, as_of=date(2025, 2, 28))
    assert (
        collect_validation_errors(spark, backdated_validator, {})[0][0]["msg"]
        == "Value error, Fecha 2025-03-01 no puede ser futura"
    )


def test_validator_applies_custom_rule(spark, validator):
    weekend_rule = business_rule(
        "fecha_accidente", "weekday(_day) > 4", "%s cae en fin de semana", "_day"
    )
    custom_validator = replace(validator, rules=(*validator.rules, weekend_rule))
    saturday_errors, monday_errors = collect_validation_errors(
        spark, custom_validator, {}, {"fecha_accidente": "2025-03-03"}
    )
    assert ([error["msg"] for error in saturday_errors], monday_errors) == (
        ["Value error, 2025-03-01 cae en fin de semana"],
        [],
    )


def test_output_counts_reconcile_and_valid_rows_pass_revalidation(
    spark, odd_dir, validator, tmp_path
):
    valid_df = plans.validate_claims(spark, odd_dir, tmp_path)
    plans.quarantine_claims(spark, odd_dir, tmp_path)

    valid_rows = load_json_lines(tmp_path / "validos")
    quarantined_rows = load_json_lines(tmp_path / "cuarentena")
    assert_same_rows(valid_df, valid_rows)
    assert any(row["codigo_proveedor"] is None for row in valid_rows)
    assert len(valid_rows) + len(quarantined_rows) == len(
        read_table_rows(odd_dir, "claims_raw")
    )
    assert all(
        [error["loc"][0] for error in row["errores"]] == row["campos"]
        for row in quarantined_rows
    )
    assert_same_rows(
        validator.valid(jobs.read_valid_claims(spark, tmp_path / "validos")), valid_rows
    )


def test_run_trace_is_append_only(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(plans.validation_trace(spark, odd_dir, tmp_path))
    assert_same_rows(plans.validation_trace(spark, odd_dir, tmp_path), first_run_rows)
    entries = load_json_lines(tmp_path / "traza")
    assert Counter(entry["fase"] for entry in entries) == {
        "ingesta": 2 * len(first_run_rows),
        "validacion": 2 * len(first_run_rows),
    }
    assert all(entry["anotado_en"].endswith("Z") for entry in entries)


def test_replay_leaves_unrecoverable_records_unchanged_in_quarantine(
    spark, odd_dir, validator, tmp_path
):
    quarantined_df = jobs.write_quarantine(
        landed_table(spark, odd_dir), tmp_path / "before", validator
    )
    jobs.replay_quarantine(
        quarantined_df, tmp_path / "recovered", tmp_path / "after", validator
    )

    recovered_ids = {
        row["registro_id"] for row in load_json_lines(tmp_path / "recovered")
    }
    unrecovered_by_id = {
        row["registro_id"]: row
        for row in collect_rows(quarantined_df)
        if row["registro_id"] not in recovered_ids
    }
    assert recovered_ids and unrecovered_by_id
    assert_same_rows(
        read_quarantine(spark, tmp_path / "after"), list(unrecovered_by_id.values())
    )


def test_landed_claims_are_read_once_for_validation_and_once_for_writing(
    spark, odd_dir, validator, tmp_path
):
    claims_df = landed_table(spark, odd_dir)
    outputs = Platform(spark, tmp_path).outputs
    rows_per_scan = measure_rows_read(
        spark, lambda: jobs.validate_landed(claims_df, outputs, validator)
    )
    total_count = claims_df.count()
    valid_count = validator.valid(claims_df).count()
    catalog_counts = (
        validator.catalog.types.count(),
        validator.catalog.providers.count(),
    )
    assert sorted(
        count for count in rows_per_scan if count not in catalog_counts
    ) == sorted([total_count, valid_count, total_count - valid_count])


@pytest.mark.parametrize(
    "kept", ["true", "false", "registro_id = 1", "registro_id > 1"]
)
def test_validation_routes_and_traces_all_rows_of_edge_case_inputs(
    spark, validator, tmp_path, kept
):
    invalid_rows = [
        make_landed_row(2, tipo_seguro=None, importe_reclamado=NAN),
        make_landed_row(2, dni_asegurado=""),
    ]
    rows = [
        make_landed_row(1),
        make_landed_row(1),
        make_landed_row(None),
        *invalid_rows,
        dict.fromkeys(make_landed_row(3)),
    ]
    claims_df = make_table_df(spark, "claims_raw", rows).filter(kept)
    platform = Platform(spark, tmp_path)
    jobs.validate_landed(claims_df, platform.outputs, validator)

    valid_df = validator.valid(claims_df).select(*jobs.VALID_CLAIM)
    assert_same_rows(jobs.read_valid_claims(spark, platform.outputs.valid), valid_df)
    assert (
        len(load_json_lines(platform.outputs.quarantine))
        == claims_df.count() - valid_df.count()
    )
    expected_trace_df = metrics.build_trace_entries(
        metrics.compute_validation_metrics(validator, validator.check(claims_df))
    )
    assert_same_rows(
        platform.trace.read().select(*expected_trace_df.columns), expected_trace_df
    )
