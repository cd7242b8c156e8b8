"""End-to-end CLI tests covering typical operator workflows."""

import json
import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from claimlake import cli
from claimlake.cli.commands import EXIT_TESTS_FAILED
from claimlake.reports import directory as reports
from tests import odd_tables
from tests.odd_tables import (
    make_accepted_row,
    make_claim,
    make_correction_row,
    make_landed_row,
)
from tests.support import load_json_lines


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> tuple[int, str]:
        return cli.main([str(arg) for arg in args], spark), capsys.readouterr().out

    return run


@pytest.fixture
def claim_file(tmp_path):
    claims = [
        make_claim(siniestro_id=10001),
        make_claim(siniestro_id=10001, fecha_accidente="2025-06-01"),
        make_claim(tipo_seguro=""),
    ]
    path = tmp_path / "claims.jsonl"
    path.write_text("\n".join(map(json.dumps, claims)))
    return path


def test_individual_commands_run_pipeline_end_to_end(
    command, claim_file, odd_dir, tmp_path
):
    valid, rejects, trace, lake, models = (
        tmp_path / name for name in ("valid", "rejects", "trace", "lake", "models")
    )
    _, output = command(
        "validate",
        claim_file,
        valid,
        rejects,
        trace,
        "--catalog",
        odd_dir,
        "--as-of",
        "2025-05-31",
    )
    assert (
        output.startswith("1 valid, 2 rejected\n")
        and "Fecha 2025-06-01 no puede ser futura" in output
    )
    assert (len(load_json_lines(valid)), len(load_json_lines(rejects))) == (1, 2)
    assert command("load", valid, lake, trace) == (0, "version 0: WRITE, 1 rows\n")
    phases = [
        line.split("|")[1].strip()
        for line in command("trace", trace)[1].splitlines()
        if "|ok" in line
    ]
    assert phases == ["transformacion_delta", "validacion", "ingesta"]

    command("models", lake, models, "--select", "silver")
    assert [model_dir.name for model_dir in models.iterdir()] == ["silver_siniestros"]
    assert (
        "gold_top_proveedores" in command("models", lake, models, "--select", "gold")[1]
    )
    exit_code, output = command("test", models)
    assert (exit_code, output.splitlines()[-1]) == (0, "all data tests passed")

    subqueries = "(SELECT count(*) FROM siniestros_bronze) AS a, (SELECT sum(anio_accidente) FROM siniestros_gold) AS b"
    query = f"SELECT {subqueries}, anio_mes FROM gold_kpi_mensual"
    command(
        "sql",
        lake,
        query,
        "--raw",
        claim_file,
        "--warehouse",
        models,
        "--save",
        tmp_path / "answer",
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"a": 3, "b": 2025, "anio_mes": "2025-03"}
    ]


def test_failing_data_test_sets_exit_code(command, claim_file, odd_dir, tmp_path):
    exit_code, output = command(
        "run",
        claim_file,
        tmp_path / "root",
        "--catalog",
        odd_dir,
        "--as-of",
        "2025-12-31",
    )
    assert (exit_code, output.splitlines()[-1]) == (
        EXIT_TESTS_FAILED,
        "some data tests failed",
    )
    assert output.startswith("3 ingested, 2 valid, 1 rejected\n")
    assert "|unique|10001|2 " in command("failures", tmp_path / "root" / "modelos")[1]


def test_validate_falls_back_to_default_catalog(command, tmp_path):
    source = tmp_path / "export.json"
    source.write_text(
        json.dumps(
            [
                make_claim(),
                make_claim(codigo_proveedor="TALLER_003"),
                make_claim(importe_reclamado=30000.5),
            ]
        )
    )
    _, output = command(
        "validate",
        source,
        *(tmp_path / name for name in ("valid", "rejects", "trace")),
        "--arrays",
    )
    assert output.startswith("1 valid, 2 rejected\n")


def test_all_reports_run_on_raw_files_or_lake(command, claim_file, tmp_path):
    lake = tmp_path / "lake"
    command("load", claim_file, lake, tmp_path / "trace")
    row_counts = {}
    for name in (
        reports.get_report_descriptions().keys() - reports.BRONZE_REPORTS.keys()
    ):
        command(
            "report",
            name,
            claim_file if name in reports.RAW_FILE_REPORTS else lake,
            "--save",
            tmp_path / name,
        )
        row_counts[name] = pq.read_table(tmp_path / name).num_rows
    exception_reports = {
        "suspect-provider",
        "bad-amount",
        "provider-integrity",
        "high-impact-claims",
    }
    assert {
        name for name, count in row_counts.items() if not count
    } == exception_reports | {"amount-outliers", "iterated-outliers"}
    assert (
        row_counts["bad-type"],
        row_counts["error-rate"],
        row_counts["kpi-by-type"],
        row_counts["daily-cost"],
    ) == (1, 2, 2, 365)


def test_streams_share_root_and_default_as_of_date_to_today(command, tmp_path):
    def date_from_today(offset_days: int) -> str:
        return str(date.today() + timedelta(offset_days))

    tables = {
        "claims_raw": [
            make_landed_row(
                1, fecha_accidente=date_from_today(-2), importe_reclamado=2e4
            ),
            make_landed_row(2, fecha_accidente=date_from_today(2)),
        ],
        "claims_accepted": [make_accepted_row(1)],
        "claim_corrections": [make_correction_row(7, siniestro_id=20002)],
    }
    data_dir = odd_tables.write_data_dir(tmp_path / "data", tables)
    root = tmp_path / "root"
    for job, feed in cli.commands.STREAM_FEEDS.items():
        assert command("stream", job, f"{data_dir}/{feed}.parquet", root)[0] == 0

    def read_column(table: str, column: str) -> list:
        command("show", root / table, "--save", tmp_path / table)
        return sorted(pq.read_table(tmp_path / table)[column].to_pylist())

    assert (
        read_column("lago", "origen_id"),
        read_column("cuarentena_continua", "registro_id"),
    ) == ([1, 7], [2])
    assert (
        read_column("alertas_importe", "registro_id"),
        read_column("tasa_rechazo_diaria", "tasa_rechazo"),
    ) == ([1], [0.5])


def test_run_persists_raw_records_and_model_docs(command, claim_file, tmp_path):
    root = tmp_path / "root"
    command("run", claim_file, root)
    claim_file.write_text("")

    def run_and_collect(*args) -> list[dict]:
        output_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        command(*args, "--save", output_dir)
        return pq.read_table(output_dir).to_pylist()

    expected_counts = {
        "ingestados": 3,
        "validados": 2,
        "rechazados": 1,
        "ilegibles": 0,
        "tipo_invalido": 1,
    }
    assert {"fichero": None} | expected_counts in run_and_collect(
        "report", "quality-summary", root / "bronce"
    )
    assert [
        row["indice"] for row in run_and_collect("report", "bad-type", root / "bronce")
    ] == [2]
    assert run_and_collect(
        "sql", root / "lago", "SELECT count(*) AS n FROM siniestros_bronze"
    ) == [{"n": 3}]
    with pytest.raises(SystemExit):
        command("report", "bad-type", root / "lago")
    assert [
        (run["cargados"], run["resultado"])
        for run in run_and_collect("runs", root / "traza")
    ] == [(2, "OK")]
    assert "Identificador único del siniestro" in command("docs", root / "modelos")[1]


def test_custom_insurance_type_applies_to_error_messages_and_data_tests(
    command, tmp_path
):
    types = [
        {"tipo_seguro": insurance_type, "importe_maximo": 9000.0}
        for insurance_type in ("VIDA", "COCHE")
    ]
    pq.write_table(
        odd_tables.make_arrow_table("insurance_types", types),
        tmp_path / "insurance_types.parquet",
    )
    provider = {"codigo_proveedor": "NOTARIA_1", "tipo_seguro": "VIDA"}
    pq.write_table(
        odd_tables.make_arrow_table("providers", [provider]),
        tmp_path / "providers.parquet",
    )
    (tmp_path / "claims.jsonl").write_text(
        "\n".join(
            map(json.dumps, [make_claim(**provider), make_claim(tipo_seguro="SALUD")])
        )
    )

    assert (
        command(
            "run", tmp_path / "claims.jsonl", tmp_path / "root", "--catalog", tmp_path
        )[0]
        == 0
    )
    assert load_json_lines(tmp_path / "root" / "cuarentena")[0]["errores"][0][
        "msg"
    ].endswith("['COCHE', 'VIDA']")
    assert command("test", tmp_path / "root" / "modelos")[0] == EXIT_TESTS_FAILED


def test_plan_runs_by_name(command, sample_dir, tmp_path):
    assert (
        "TOTAL VALIDADOS |0 "
        in command("plan", "gold_quality_summary", sample_dir, "--as-of", "1800-01-01")[
            1
        ]
    )
    command("plan", "validate_claims", sample_dir, "--output-dir", tmp_path)
    assert load_json_lines(tmp_path / "validos")
