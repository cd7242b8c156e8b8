"""Tests for reading and validating JSON claim files, checked against a pure Python reference implementation."""

import json
import random
import statistics
from collections import Counter

import pytest

from claimlake.full_run import Platform
from claimlake.plans import claim_files
from claimlake.schemas import CLAIM_FIELDS
from claimlake.sources import claim_json, json_files, line_archive
from claimlake.validation import jobs
from claimlake.validation.jobs import (
    ValidationOutputs,
    validate_exports,
    validate_line_files,
)
from tests import brute_force, odd_tables
from tests.brute_force import (
    JsonObject,
    read_nonblank_lines,
    declared_fields,
    group_rows,
)
from tests.odd_tables import make_claim
from tests.support import (
    assert_same_rows,
    load_json_lines,
    physical_plan,
    collect_rows,
    measure_rows_read,
    settings,
    read_table_rows,
)

NESTED_CLAIM = make_claim(tipo_seguro=[1.5, {"a": None}], codigo_proveedor=True)


@pytest.fixture
def outputs(tmp_path) -> ValidationOutputs:
    return ValidationOutputs(
        *(str(tmp_path / name) for name in ("valid", "quarantine", "trace"))
    )


def expected_typed_lines(data_dir) -> list[dict]:
    return [
        {"linea_id": line["linea_id"], **declared_fields(line["record"])}
        | {"corrupto": type(line["record"]) is not JsonObject}
        for line in read_nonblank_lines(data_dir)
    ]


def export_elements(data_dir) -> list[tuple]:
    """Return (export ID, index, parsed element) tuples. The index is -1 if the file is not a JSON array."""
    exports = read_table_rows(data_dir, "claim_exports")
    parsed_exports = {
        row["exportacion_id"]: brute_force.parse_json(row["contenido"])
        for row in exports
    }
    return [
        (export_id, index, element)
        for export_id, content in parsed_exports.items()
        for index, element in (
            enumerate(content) if isinstance(content, list) else [(-1, None)]
        )
    ]


def test_typed_lines(spark, data_dir):
    assert_same_rows(
        claim_files.read_typed_json_lines(spark, data_dir),
        expected_typed_lines(data_dir),
    )


def generate_corrupted_texts(originals: list[str], count: int) -> list[str]:
    """Generate synthetic corrupted texts by randomly inserting and deleting characters."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        chars = list(rng.choice(originals))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 2)] = rng.choice(
                ['"', "\\", ",", ":", " ", "", *"{}[]~01.-e\tñ"]
            )
        texts.append("".join(chars))
    return texts


def test_fuzzed_lines_match_strict_parser(spark, tmp_path):
    texts = generate_corrupted_texts(
        [json.dumps(make_claim()), json.dumps(NESTED_CLAIM)], 6000
    )
    lines = [
        {"linea_id": line_id, "fichero_id": 1, "texto": text}
        for line_id, text in enumerate(texts)
    ]
    data_dir = odd_tables.write_data_dir(tmp_path, {"claim_lines": lines})
    expected = expected_typed_lines(data_dir)
    assert 1000 < sum(row["corrupto"] for row in expected) < 5000
    assert_same_rows(claim_files.read_typed_json_lines(spark, data_dir), expected)


def expected_typed_exports(data_dir) -> list[dict]:
    return [
        {
            "exportacion_id": export_id,
            "indice": index,
            **declared_fields(element),
            "corrupto": index < 0,
        }
        for export_id, index, element in export_elements(data_dir)
    ]


def test_typed_exports(spark, data_dir):
    assert_same_rows(
        claim_files.read_json_array_files(spark, data_dir),
        expected_typed_exports(data_dir),
    )


def test_fuzzed_exports_match_strict_parser(spark, tmp_path):
    arrays = [make_claim(), NESTED_CLAIM], [
        '{"siniestro_id": 1}',
        None,
        1.5,
        [{}],
        {"tipo_seguro": "~"},
    ]
    texts = generate_corrupted_texts([json.dumps(array) for array in arrays], 6000)
    exports = [
        {"exportacion_id": export_id, "contenido": text}
        for export_id, text in enumerate(texts)
    ]
    data_dir = odd_tables.write_data_dir(tmp_path, {"claim_exports": exports})
    expected = expected_typed_exports(data_dir)
    assert 1000 < sum(row["corrupto"] for row in expected) < 5000
    assert_same_rows(claim_files.read_json_array_files(spark, data_dir), expected)


def test_schema_errors(spark, data_dir):
    expected = [
        {"linea_id": line["linea_id"], "campo": field, "tipo_error": error_type}
        for line in read_nonblank_lines(data_dir)
        if isinstance(line["record"], JsonObject)
        for field, error_type in brute_force.find_schema_errors(line["record"]).items()
    ]
    assert_same_rows(claim_files.json_schema_errors(spark, data_dir), expected)


def test_field_profile(spark, data_dir):
    occurrences = []
    for line in read_nonblank_lines(data_dir):
        if isinstance(line["record"], JsonObject):
            types = {key: brute_force.json_type(value) for key, value in line["record"]}
            occurrences += [
                (key_and_type, line)
                for key_and_type in (
                    dict.fromkeys(CLAIM_FIELDS, "missing") | types
                ).items()
            ]
    expected = [
        {
            "clave": key,
            "tipo_json": json_type,
            "declarada": key in CLAIM_FIELDS,
            "lineas": len(group),
            "ficheros": len({line["fichero_id"] for _, line in group}),
            "primera_linea_id": min(line["linea_id"] for _, line in group),
        }
        for (key, json_type), group in group_rows(
            occurrences, lambda occurrence: occurrence[0]
        ).items()
    ]
    assert_same_rows(claim_files.json_field_profile(spark, data_dir), expected)


def test_archived_line_validation_matches_reference(spark, data_dir):
    find_invalid_fields = brute_force.ReferenceValidator(data_dir)
    expected = [
        {"linea_id": line["linea_id"], "fichero_id": file_id, "indice": index}
        | {
            "valido": not find_invalid_fields(line["record"]),
            "campos": find_invalid_fields(line["record"]),
        }
        for file_id, lines in group_rows(
            read_nonblank_lines(data_dir), lambda line: line["fichero_id"]
        ).items()
        for index, line in enumerate(lines)
    ]
    assert_same_rows(claim_files.validate_claim_files(spark, data_dir), expected)


def test_archived_lines_are_validated_and_stored_verbatim(spark, tmp_path):
    # Synthetic lines with BOMs and line breaks, which a text file reader would strip or split on.
    texts = [
        "\ufeff",
        "\ufeff" + json.dumps(make_claim()),
        json.dumps(make_claim(), indent=1),
        "\r",
        json.dumps(make_claim()) + "\r",
    ]
    texts.append(json.dumps(make_claim(siniestro_id=1), indent=1))
    lines = [
        {"linea_id": line_id, "fichero_id": 1, "texto": text}
        for line_id, text in enumerate(texts)
    ]
    data_dir = odd_tables.write_data_dir(tmp_path, {"claim_lines": lines})
    platform = Platform(spark, tmp_path / "out")
    results_df = claim_files.validate_claim_files(spark, data_dir, tmp_path / "out")
    assert [row["valido"] for row in collect_rows(results_df.orderBy("indice"))] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    originals = {
        reject["indice"]: reject["datos_originales"]
        for reject in load_json_lines(platform.outputs.quarantine)
    }
    assert originals == {index: texts[index] for index in (0, 1, 3, 5)}
    claim_files.raw_to_bronze(spark, data_dir, tmp_path / "out")
    assert [
        row["texto"] for row in collect_rows(platform.bronze.read().orderBy("indice"))
    ] == texts


def test_lines_are_validated_without_shuffle(spark, sample_dir, monkeypatch):
    plans, original_materialize = [], jobs.materialize
    monkeypatch.setattr(
        jobs,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        results_plan = physical_plan(
            claim_files.validate_claim_files(spark, sample_dir)
        )
    assert (
        len(plans) == 1 and "FileScan json" in plans[0] and " Exchange " not in plans[0]
    )
    assert "texto" not in results_plan and "evidencia" not in results_plan


def test_archive_line_index_is_not_recomputed_per_output(spark, sample_dir):
    lines_df = spark.read.parquet(
        f"{sample_dir}/claim_lines.parquet"
    ).withColumnRenamed("fichero_id", "fichero")
    plan = physical_plan(line_archive.with_line_index(lines_df))
    assert "Window" not in plan and "Aggregate" not in plan


def test_counting_validated_lines_adds_no_extra_scan(
    spark, validator, outputs, tmp_path
):
    source = tmp_path / "claims.jsonl"
    source.write_text(f"{json.dumps(make_claim())}\n{{}}\n" * 25)
    scans = measure_rows_read(
        spark, lambda: validate_line_files(spark, str(source), outputs, validator)
    )
    # Expect one scan to parse the lines, one to index them and one for each of the two outputs.
    assert scans.count(50) == 4


def test_archive_with_null_and_duplicate_ids(spark, tmp_path, either_size):
    valid = json.dumps(make_claim())
    invalid = json.dumps(make_claim(siniestro_id=1))
    rows = [
        (-1, 1, invalid),
        (2, 1, valid),
        (2, 1, valid),
        (3, 1, None),
        (4, 1, " "),
        (700, 1, invalid),
        (700, 2, invalid),
    ]
    rows += [(5, None, valid), (6, None, invalid), (None, 1, invalid)]
    lines = [dict(zip(("linea_id", "fichero_id", "texto"), row)) for row in rows]
    data_dir = odd_tables.write_data_dir(tmp_path, {"claim_lines": lines})
    platform = Platform(spark, tmp_path / "out")
    claim_files.raw_to_bronze(spark, data_dir, tmp_path / "out")

    def get_line_keys(records: list[dict]) -> list[tuple]:
        return sorted((record["fichero"], record["indice"]) for record in records)

    assert get_line_keys(collect_rows(platform.bronze.read())) == [
        (1, 0),
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 0),
    ]
    assert get_line_keys(load_json_lines(platform.outputs.quarantine)) == [
        (1, 0),
        (1, 2),
        (2, 0),
    ]
    (run,) = collect_rows(platform.audit())
    assert [
        run[name]
        for name in ("generados", "validos", "invalidos", "errores", "cargados")
    ] == [8, 3, 5, 5, 3]


def test_bronze_quality_summary(spark, data_dir):
    find_invalid_fields = brute_force.ReferenceValidator(data_dir)
    lines = read_nonblank_lines(data_dir)
    lines_by_file = group_rows(lines, lambda line: line["fichero_id"]) | {None: lines}
    results_by_file = {
        file_id: [find_invalid_fields(line["record"]) for line in file_lines]
        for file_id, file_lines in lines_by_file.items()
    }
    expected = [
        {
            "fichero_id": file_id,
            "ingestados": len(results),
            "validados": results.count([]),
        }
        | {"rechazados": sum(map(bool, results)), "ilegibles": results.count(["json"])}
        | {"tipo_invalido": sum("tipo_seguro" in fields for fields in results)}
        for file_id, results in results_by_file.items()
    ]
    assert_same_rows(claim_files.raw_to_bronze(spark, data_dir), expected)


def test_json_exceeding_parser_limits_is_quarantined_intact(
    spark, validator, outputs, tmp_path
):
    # Synthetic claims: one exceeds the maximum key length, the other the maximum nesting depth.
    texts = [
        json.dumps(make_claim() | {"k" * 60_000: 1}),
        json.dumps(make_claim(k=[])).replace("[]", "[" * 1100 + "]" * 1100),
    ]
    (tmp_path / "claims.jsonl").write_text("\n".join(texts))
    validate_line_files(spark, str(tmp_path / "claims.jsonl"), outputs, validator)
    assert {
        reject["datos_originales"] for reject in load_json_lines(outputs.quarantine)
    } == set(texts)


def test_export_validation_matches_reference(spark, data_dir):
    find_invalid_fields = brute_force.ReferenceValidator(data_dir)
    expected = [
        {
            "exportacion_id": export_id,
            "indice": index,
            "valido": not find_invalid_fields(element),
            "campos": find_invalid_fields(element),
        }
        for export_id, index, element in export_elements(data_dir)
    ]
    assert_same_rows(claim_files.validate_export_files(spark, data_dir), expected)


def test_raw_to_gold_computes_kpis_from_valid_lines(spark, data_dir):
    find_invalid_fields = brute_force.ReferenceValidator(data_dir)
    valid_claims = [
        dict(line["record"])
        for line in read_nonblank_lines(data_dir)
        if not find_invalid_fields(line["record"])
    ]
    expected = []
    for (month, insurance_type), claims in group_rows(
        valid_claims, lambda row: (row["fecha_accidente"][:7], row["tipo_seguro"])
    ).items():
        amounts = [float(row["importe_reclamado"]) for row in claims]
        expected.append(
            {
                "anio_mes": month,
                "tipo_seguro": insurance_type,
                "num_siniestros": len(claims),
                "importe_total": sum(amounts),
            }
            | {"mediana_importe": statistics.median(amounts)}
            | {
                "proveedores_distintos": len(
                    {row.get("codigo_proveedor") for row in claims} - {None}
                )
            }
        )
    assert_same_rows(claim_files.raw_to_gold(spark, data_dir), expected)


def test_job_writes_typed_claims_quarantine_and_trace(
    spark, validator, outputs, tmp_path
):
    coercible_claim = make_claim(
        siniestro_id="12345",
        importe_reclamado=True,
        fecha_accidente="2025-03-01T10:30",
        nota="x",
    )
    del coercible_claim["codigo_proveedor"]
    invalid_line = json.dumps(
        make_claim(siniestro_id="S-1", tipo_seguro="VEHÍCULO"), ensure_ascii=False
    )
    source = tmp_path / "claims.jsonl"
    source.write_bytes(
        "\r\n".join(
            [json.dumps(coercible_claim), "", invalid_line, "  ", '{"cut": ']
        ).encode()
    )

    validate_line_files(spark, str(source), outputs, validator)

    assert load_json_lines(outputs.valid) == [
        make_claim(importe_reclamado=1.0, codigo_proveedor=None)
    ]
    invalid_record, malformed_record = sorted(
        load_json_lines(outputs.quarantine), key=lambda reject: reject["indice"]
    )
    assert (
        invalid_record["indice"],
        invalid_record["siniestro_id"],
        invalid_record["datos_originales"],
    ) == (1, "S-1", invalid_line)
    assert invalid_record["fichero"].endswith("claims.jsonl")
    assert [
        (error["type"], error["loc"], error["input"])
        for error in invalid_record["errores"]
    ] == [
        ("int_parsing", ["siniestro_id"], "S-1"),
        ("value_error", ["tipo_seguro"], "VEHÍCULO"),
    ]
    assert (
        malformed_record["indice"],
        [error["type"] for error in malformed_record["errores"]],
    ) == (2, ["json_invalid"])
    ingestion, validation = sorted(
        load_json_lines(outputs.trace), key=lambda entry: entry["fase"]
    )
    assert (ingestion["fase"], ingestion["registros_generados"]) == ("ingesta", 3)
    assert (validation["registros_validos"], validation["tasa_rechazo"]) == (1, 0.6667)
    assert [reason["campo"] for reason in validation["motivos_rechazo"]] == [
        "json",
        "siniestro_id",
        "tipo_seguro",
    ]


def test_rerun_overwrites_outputs_and_appends_to_trace(
    spark, validator, outputs, tmp_path
):
    source = tmp_path / "claims.jsonl"
    for claim_id in (11111, 22222):
        source.write_text(json.dumps(make_claim(siniestro_id=claim_id)) + "\n{}\n")
        validate_line_files(spark, str(source), outputs, validator)
    assert [row["siniestro_id"] for row in load_json_lines(outputs.valid)] == [22222]
    assert len(load_json_lines(outputs.quarantine)) == 1
    assert Counter(entry["fase"] for entry in load_json_lines(outputs.trace)) == {
        "ingesta": 2,
        "validacion": 2,
    }


def test_line_index_is_preserved_across_input_splits(
    spark, validator, outputs, tmp_path, either_size
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name, count in {"long.jsonl": 400, "short.jsonl": 3}.items():
        lines = (
            json.dumps(make_claim(siniestro_id=claim_id)) + "\n" * (1 + claim_id % 3)
            for claim_id in range(count)
        )
        (input_dir / name).write_text("".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        validate_line_files(spark, str(input_dir), outputs, validator)
    rejects = load_json_lines(outputs.quarantine)
    assert len(rejects) == 403
    assert all(str(reject["indice"]) == reject["siniestro_id"] for reject in rejects)


def test_exports_are_read_whole_and_malformed_file_yields_one_reject(
    spark, validator, outputs, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.json").write_text(
        json.dumps(
            [make_claim(), "text", make_claim(importe_reclamado=-1.50)], indent=2
        )
    )
    (input_dir / "cut.json").write_text('[\n  {"siniestro_id": 1')

    results_df = validate_exports(
        json_files.read_exports(spark, str(input_dir)), outputs, validator
    )

    invalid_fields = {row["indice"]: row["campos"] for row in collect_rows(results_df)}
    assert invalid_fields == {
        -1: ["json"],
        0: [],
        1: ["json"],
        2: ["importe_reclamado"],
    }
    originals = {
        reject["indice"]: reject["datos_originales"]
        for reject in load_json_lines(outputs.quarantine)
    }
    assert (originals[-1], originals[1]) == (
        (input_dir / "cut.json").read_text(),
        '"text"',
    )
    assert json.loads(originals[2]) == make_claim(importe_reclamado=-1.5)


def test_empty_export_yields_one_reject(spark, validator, outputs, tmp_path):
    input_dir = tmp_path / "in box" / "a%20b"
    input_dir.mkdir(parents=True)
    for name, text in {
        "good one.json": json.dumps([make_claim()]),
        "empty one.json": "",
        "_SUCCESS": "",
    }.items():
        (input_dir / name).write_text(text)
    results_df = validate_exports(
        json_files.read_exports(spark, str(input_dir.parent)), outputs, validator
    )
    actual = sorted(
        (row["fichero"].rpartition("/")[2], row["indice"], row["campos"])
        for row in collect_rows(results_df)
    )
    assert actual == [("empty%20one.json", -1, ["json"]), ("good%20one.json", 0, [])]


def test_large_export_is_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "large.json").write_text(
        json.dumps([make_claim(siniestro_id=claim_id) for claim_id in range(30_000)])
    )
    claims_df = claim_json.parse_typed_exports(
        json_files.read_exports(spark, str(tmp_path))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_rows(
            claims_df.selectExpr(
                "indice", "siniestro_id", "spark_partition_id() AS task"
            )
        )
    assert sorted((row["indice"], row["siniestro_id"]) for row in rows) == [
        (n, n) for n in range(30_000)
    ]
    assert max(Counter(row["task"] for row in rows).values()) < 5000


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    for count in (1, 2):
        json_files.write_json_lines(spark.range(count), str(tmp_path / "out"))
    (backup_dir,) = tmp_path.glob(".out.replaced-*")
    assert len(load_json_lines(tmp_path / "out")) == 2
    assert (
        "".join(file.read_text() for file in backup_dir.glob("part-*")) == '{"id":0}\n'
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    json_files.write_json_lines(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(Exception, match="stopped"):
        json_files.write_json_lines(
            spark.range(1).selectExpr("string(raise_error('stopped'))"),
            str(tmp_path / "out"),
        )
    assert len(load_json_lines(tmp_path / "out")) == 2


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_path_with_unrelated_content_is_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        json_files.write_json_lines(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_job_writes_nothing_when_an_output_path_conflicts(spark, validator, tmp_path):
    source = tmp_path / "claims.jsonl"
    source.write_text("{}")
    outputs = ValidationOutputs(
        str(source), str(tmp_path / "quarantine"), str(tmp_path / "trace")
    )
    with pytest.raises(FileExistsError):
        validate_line_files(spark, str(source), outputs, validator)
    assert list(tmp_path.iterdir()) == [source]
