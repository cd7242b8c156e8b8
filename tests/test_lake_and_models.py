"""Test the side effects, idempotency and failure recovery of lake jobs, model tables and the full pipeline."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from claimlake import full_run
from claimlake.full_run import Platform
from claimlake.lake import audit, jobs
from claimlake.lake.layout import lake_rows, open_lake
from claimlake.models import gold
from claimlake.models.refresh import find_changed_groups
from claimlake.models.silver import build_silver_claims
from claimlake.models.warehouse import (
    MONTHLY,
    PROVIDERS,
    SILVER,
    TEST_REPORT,
    Warehouse,
)
from claimlake.plans import inputs, models
from claimlake.reports import traces
from claimlake.schemas import CLAIM_KEY
from claimlake.sources.tables import read_table
from claimlake.sources.trace import RunTrace
from tests.odd_tables import (
    make_accepted_row,
    make_claim,
    make_correction_row,
    make_table_df,
)
from tests.support import assert_same_rows, collect_rows, measure_rows_read


@pytest.fixture
def lake(spark, tmp_path):
    return open_lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def trace(spark, tmp_path):
    return RunTrace(spark, str(tmp_path / "trace"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "models"))


@pytest.fixture
def four_claims(spark):
    rows = [
        make_accepted_row(
            1,
            siniestro_id=10001,
            fecha_accidente="2024-01-10",
            importe_reclamado=6000.0,
        ),
        make_accepted_row(2, siniestro_id=10002, fecha_accidente="2024-02-10"),
        make_accepted_row(3, siniestro_id=10003, fecha_accidente="2025-01-10"),
        make_accepted_row(
            4, siniestro_id=10004, fecha_accidente="2024-01-10", tipo_seguro="HOGAR"
        ),
    ]
    return make_table_df(spark, "claims_accepted", rows)


def corrupt_files(files) -> None:
    for file in files:
        file.write_bytes(b"made unreadable by the test")


def test_load_overwrites_lake_and_writes_trace_unless_input_is_empty(
    lake, trace, four_claims, tmp_path
):
    assert jobs.load(four_claims.limit(0), lake, trace) is None
    assert not list(tmp_path.iterdir())
    for claims in (
        four_claims,
        four_claims.limit(0),
        four_claims.filter("fila_id = 4"),
    ):
        jobs.load(claims, lake, trace)

    assert [row["origen_id"] for row in collect_rows(lake.read())] == [4]
    columns = (
        "delta_version",
        "registros_entrada",
        "registros_salida",
        "particiones_generadas",
        "output_path",
    )
    entries = [
        tuple(entry)
        for entry in trace.read().orderBy("anotado_en").select(*columns).collect()
    ]
    assert entries == [
        (0, 4, 4, ["COCHE", "HOGAR"], lake.path),
        (1, 1, 1, ["HOGAR"], lake.path),
    ]


def test_load_scans_input_and_output_once_each(spark, lake, trace, tmp_path):
    (tmp_path / "claims.jsonl").write_text("\n".join([json.dumps(make_claim())] * 50))
    scans = measure_rows_read(
        spark, lambda: jobs.load_files(tmp_path / "claims.jsonl", lake, trace)
    )
    assert [row_count for row_count in scans if row_count > 1] == [50, 50]


def test_load_counts_duplicate_empty_and_malformed_records(lake, trace, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        *[json.dumps(make_claim(fila_id=1))] * 2,
        "{}",
        "",
        "  ",
        '{"cut": ',
        '{"siniestro_id": "x"}',
        "[{}, {}]",
    ]
    (tmp_path / "claims.jsonl").write_text("\n".join(lines))
    (tmp_path / "blank.jsonl").write_text("\n  \n")
    assert jobs.load_files(tmp_path / "blank.jsonl", lake, trace) is None
    jobs.load_files(tmp_path / "claims.jsonl", lake, trace)
    assert [
        (entry["registros_entrada"], entry["registros_salida"])
        for entry in collect_rows(trace.read())
    ] == [(7, 7)]


def test_rows_reread_on_task_retry_are_not_traced_as_lost(
    lake, trace, four_claims, monkeypatch
):
    class DoubleCountingObservation(Observation):
        get = {"rows": 8}

    monkeypatch.setattr(jobs, "Observation", DoubleCountingObservation)
    jobs.load(four_claims, lake, trace)
    assert [
        (entry["registros_entrada"], entry["registros_salida"])
        for entry in collect_rows(trace.read())
    ] == [(4, 4)]


def test_scan_prunes_other_partitions(lake, four_claims):
    lake.overwrite(lake_rows(four_claims))
    target_partition = "tipo_seguro=COCHE/anio_accidente=2024"
    corrupt_files(
        file
        for file in Path(lake.path).rglob("*.parquet")
        if target_partition not in str(file)
    )
    assert [
        row["origen_id"]
        for row in collect_rows(audit.large_claims(lake, "COCHE", "2024", 5000))
    ] == [1]


def test_merge_is_idempotent(spark, odd_dir, lake):
    lake.overwrite(lake_rows(inputs.read_accepted_claims(spark, odd_dir)))
    for _ in range(2):
        jobs.merge_corrections(read_table(spark, odd_dir, "claim_corrections"), lake)

    assert_same_rows(lake.read(2), lake.read(1))
    assert audit.version_diff(lake, 1, 2).isEmpty()
    versions = collect_rows(audit.history(lake).orderBy("version"))
    history = [(row["operacion"], row["filas"], row["actual"]) for row in versions]
    row_counts = [lake.read(version).count() for version in range(3)]
    assert history == list(
        zip(["WRITE", "MERGE", "MERGE"], row_counts, [False, False, True])
    )


def test_append_is_idempotent_and_preserves_existing_rows(
    spark, odd_dir, validator, lake, tmp_path
):
    lake.overwrite(lake_rows(inputs.read_accepted_claims(spark, odd_dir)))
    landed = inputs.read_landed_claims(spark, odd_dir)
    first_append, second_append = (
        jobs.append_new_claims(landed, lake, tmp_path / "rejects", validator)
        for _ in range(2)
    )

    assert (first_append.isEmpty(), second_append.isEmpty(), lake.latest().version) == (
        False,
        True,
        1,
    )
    assert_same_rows(lake.read(), lake.read(0).union(first_append))
    assert (
        spark.read.text(str(tmp_path / "rejects")).count()
        == landed.count() - validator.valid(landed).count()
    )


def test_incremental_refresh_reads_and_rebuilds_only_changed_groups(
    spark, lake, warehouse, four_claims
):
    lake.overwrite(lake_rows(four_claims))
    warehouse.build(lake)
    correction = make_correction_row(
        1, siniestro_id=10001, fecha_accidente="2023-05-01", tipo_seguro=" salud"
    )
    jobs.merge_corrections(
        make_table_df(spark, "claim_corrections", [correction]), lake
    )
    expected = collect_rows(gold.monthly_kpis(build_silver_claims(lake.read())))
    assert {tuple(row) for row in find_changed_groups(lake, 0, 1).collect()} == {
        ("2024-01", "COCHE"),
        ("2023-05", "SALUD"),
    }

    corrupt_files(
        file
        for file in Path(lake.path).rglob("*.parquet")
        if "=HOGAR" in str(file) or "=2025" in str(file)
    )
    for _ in range(2):
        warehouse.refresh_monthly(lake)

    assert_same_rows(warehouse.read(MONTHLY), expected)
    assert warehouse.table(MONTHLY).latest().version == 1


def test_refresh_propagates_rollback(spark, lake, warehouse, four_claims):
    lake.overwrite(lake_rows(four_claims))
    warehouse.refresh_monthly(lake)
    corrections = [
        make_correction_row(1, siniestro_id=10001, anulado=True),
        make_correction_row(2, siniestro_id=10009),
    ]
    jobs.merge_corrections(make_table_df(spark, "claim_corrections", corrections), lake)
    warehouse.refresh_monthly(lake)
    lake.restore(0)
    warehouse.refresh_monthly(lake)

    monthly = warehouse.table(MONTHLY)
    assert "2025-03" in {row["anio_mes"] for row in collect_rows(monthly.read(1))}
    assert_same_rows(monthly.read(2), monthly.read(0))


def test_compaction_leaves_groups_unchanged(lake, warehouse, four_claims):
    for _ in range(2):
        lake.append(lake_rows(four_claims))
    warehouse.refresh_monthly(lake)
    before = collect_rows(warehouse.read(MONTHLY))
    assert find_changed_groups(lake, 1, lake.compact().version).isEmpty()
    warehouse.refresh_monthly(lake)
    assert_same_rows(warehouse.read(MONTHLY), before)
    report = audit.compaction_report(lake, 2).select(
        "filas", "ficheros_antes", "ficheros_despues"
    )
    assert sorted(map(tuple, report.collect())) == [(2, 2, 1), (2, 2, 1), (4, 2, 1)]


def test_gold_reads_persisted_silver_and_failed_build_preserves_tables(
    lake, warehouse, four_claims
):
    lake.overwrite(lake_rows(four_claims))
    warehouse.build_silver(lake)
    assert warehouse.table(MONTHLY).latest() is None

    corrupt_files(Path(lake.path).rglob("*.parquet"))
    warehouse.build_gold()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.build(lake)
    assert {
        (row["siniestros"], row["importe_total"])
        for row in collect_rows(warehouse.reconciliation())
    } == {(4, 9601.5)}


def test_restart_after_failure_in_any_phase_produces_same_tables(
    spark, validator, tmp_path, monkeypatch
):
    source = tmp_path / "claims.jsonl"
    source.write_text(
        "\n".join(
            json.dumps(make_claim(siniestro_id=claim_id))
            for claim_id in (10001, 10002, 3)
        )
    )
    baseline = Platform(spark, str(tmp_path / "unbroken"))
    restarted = Platform(spark, str(tmp_path / "restarted"))
    assert baseline.run(str(source), validator).filter("superada").count() == 8
    phases = Counter(entry["fase"] for entry in collect_rows(baseline.trace.read()))
    assert phases == {"ingesta": 1, "validacion": 1, "transformacion_delta": 1}

    def interrupt(*_):
        raise InterruptedError

    failure_points = [
        (RunTrace, "append"),
        (full_run, "load_files"),
        (Warehouse, "build_silver"),
        (gold, "provider_kpis"),
    ]
    for target, attribute in failure_points:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, attribute, interrupt)
            restarted.run(str(source), validator)
    restarted.run(str(source), validator)

    assert_same_rows(restarted.lake.read(), baseline.lake.read())
    for name in (SILVER, MONTHLY, PROVIDERS, TEST_REPORT):
        assert_same_rows(restarted.warehouse.read(name), baseline.warehouse.read(name))


def test_audit_distinguishes_incomplete_successful_and_count_mismatch_runs(
    spark, validator, tmp_path, monkeypatch
):
    source = tmp_path / "claims.jsonl"
    platform = Platform(spark, str(tmp_path / "root"))
    claims = [
        make_claim(),
        make_claim(siniestro_id=10002),
        make_claim(tipo_seguro="BARCO"),
        make_claim(tipo_seguro="MOTO"),
        [],
    ]
    source.write_text("\n".join(map(json.dumps, claims)))
    platform.validate(str(source), validator)
    platform.run(str(source), validator)
    platform.validate(str(source), validator)
    monkeypatch.setattr(
        jobs, "lake_rows", lambda df: lake_rows(df).filter("siniestro_id != 10002")
    )
    platform.load()

    runs = collect_rows(platform.audit().orderBy("ejecucion"))
    outcomes = [
        (
            run["ejecucion"],
            run["generados"],
            run["leidos"],
            run["cargados"],
            run["resultado"],
        )
        for run in runs
    ]
    assert outcomes == [
        (1, 5, None, None, "INCOMPLETA"),
        (2, 5, 2, 2, "OK"),
        (3, 5, 2, 1, "DESCUADRE"),
    ]
    assert [tuple(reason.values()) for reason in runs[0]["motivos"]] == [
        ("json", "Input should be one JSON object", 1),
        ("tipo_seguro", "Value error, Tipo de seguro '…' no válido. Debe ser …", 2),
    ]
    entries = traces.as_office_trace(platform.trace.read())
    assert sorted(
        run["resultado"] for run in collect_rows(traces.audit_office_runs(entries))
    ) == ["DESCUADRE", "INCOMPLETA", "OK"]
    assert (
        sum(reason["total"] for reason in collect_rows(traces.reject_trend(entries)))
        == 9
    )


def test_descriptions_are_persisted_with_models(spark, odd_dir, tmp_path):
    data_dictionary = collect_rows(models.model_catalog(spark, odd_dir, tmp_path))
    reopened = Warehouse(spark.newSession(), tmp_path / "modelos")
    assert Counter(row["modelo"] for row in data_dictionary) == {
        SILVER: 4,
        MONTHLY: 2,
        PROVIDERS: 1,
    }
    for row in data_dictionary:
        table = reopened.read(row["modelo"])
        column = table.schema[row["columna"]]
        assert (row["descripcion"], row["tipo_dato"]) == (
            column.metadata["comment"],
            column.dataType.simpleString(),
        )
        assert row["filas"] == table.count() and row["descripcion_modelo"]
    catalogue = {
        (row["modelo"], row["columna"]): row
        for row in collect_rows(reopened.write_catalogue())
    }
    assert catalogue.keys() == {
        (name, c)
        for name in (SILVER, MONTHLY, PROVIDERS)
        for c in reopened.read(name).columns
    }
    assert (
        catalogue[SILVER, "siniestro_id"]["pruebas"],
        catalogue[MONTHLY, "anio_mes"]["origen"],
    ) == (
        ["unique", "not_null"],
        SILVER,
    )


def test_driver_collects_stay_bounded_with_high_cardinality_types_and_providers(
    spark, lake, trace, warehouse, four_claims, monkeypatch
):
    collect_sizes = [0]
    original_collect = type(four_claims).collect
    monkeypatch.setattr(
        type(four_claims),
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    invalid_code = F.concat(F.lit("pasted text " * 6), "number")
    numbered = four_claims.limit(1).selectExpr(
        "*", "explode(sequence(1L, 100000L)) AS number"
    )
    claims = numbered.withColumns(
        {
            "oficina_id": "number",
            "tipo_seguro": invalid_code,
            "codigo_proveedor": invalid_code,
        }
    )
    jobs.load(claims, lake, trace)
    warehouse.build(lake)
    updates = claims.filter("number % 2 = 0").withColumn(
        "importe_reclamado", F.lit(1.0)
    )
    lake.merge(lake_rows(updates), CLAIM_KEY)
    warehouse.refresh_monthly(lake)
    lake.compact()

    totals = (
        warehouse.read(MONTHLY)
        .selectExpr("count(*)", "sum(num_siniestros)", "sum(importe_total)")
        .first()
    )
    assert tuple(totals) == (100_000, 100_000, 50_000 * 6001.0)
    assert lake.read().count() == warehouse.read(PROVIDERS).count() == 100_000
    assert max(collect_sizes) <= 4096
