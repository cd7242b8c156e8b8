"""Small test tables covering edge cases. All values, including national IDs and corrupted text, are synthetic.

Each table is skewed: one office, batch, claim, person or file accounts for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.bool_()
_INSTANT = pa.timestamp("us", "UTC")
_CLAIM_TYPES = {
    "siniestro_id": _ID,
    "fecha_accidente": _TEXT,
    "tipo_seguro": _TEXT,
    "importe_reclamado": pa.float64(),
    "dni_asegurado": _TEXT,
    "codigo_proveedor": _TEXT,
}
_COUNT_COLUMNS = (
    "registros_generados",
    "registros_entrada",
    "registros_validos",
    "registros_invalidos",
)
COLUMNS = {
    "claims_raw": {
        "registro_id": _ID,
        "lote_id": _ID,
        "oficina_id": _ID,
        "emitido_en": _INSTANT,
        **_CLAIM_TYPES,
    },
    "claims_accepted": {
        "fila_id": _ID,
        "oficina_id": _ID,
        "aceptado_en": _INSTANT,
        **_CLAIM_TYPES,
    },
    "claim_corrections": {
        "cambio_id": _ID,
        "oficina_id": _ID,
        "cambiado_en": _INSTANT,
        "anulado": _FLAG,
        **_CLAIM_TYPES,
    },
    "claim_lines": {"linea_id": _ID, "fichero_id": _ID, "texto": _TEXT},
    "claim_exports": {"exportacion_id": _ID, "contenido": _TEXT},
    "run_trace": {
        **{
            "traza_id": _ID,
            "oficina_id": _ID,
            "fase": _TEXT,
            "anotado_en": _INSTANT,
            "estado": _TEXT,
        },
        **dict.fromkeys(_COUNT_COLUMNS, _ID),
        "motivos_rechazo": pa.list_(pa.struct({"motivo": _TEXT, "total": _ID})),
        "registros_salida": _ID,
        "delta_version": _ID,
    },
    "insurance_types": {"tipo_seguro": _TEXT, "importe_maximo": pa.float64()},
    "providers": {"codigo_proveedor": _TEXT, "tipo_seguro": _TEXT},
}

MAX_AMOUNTS = {"SALUD": 100000.0, "HOGAR": 50000.0, "COCHE": 30000.0}
PROVIDERS = {
    f"{prefix}_{number:03d}": insurance_type
    for insurance_type, prefix in {
        "HOGAR": "HOGAR_REPAR",
        "COCHE": "TALLER",
        "SALUD": "HOSP",
    }.items()
    for number in range(1, 6)
}
CATALOG = {
    "insurance_types": [
        {"tipo_seguro": insurance_type, "importe_maximo": max_amount}
        for insurance_type, max_amount in MAX_AMOUNTS.items()
    ],
    "providers": [
        {"codigo_proveedor": code, "tipo_seguro": insurance_type}
        for code, insurance_type in PROVIDERS.items()
    ],
}

EDGE_CASE_VALUES = {
    "siniestro_id": [None, -5, 0, 9999, 10000, 99999, 100000, 2**63 - 1],
    "fecha_accidente": [
        *(
            None,
            "",
            " ",
            "20",
            "pendiente",
            "0000-00-00",
            "0000-01-01",
            "1900-01-01",
            "2025-02-29",
            "2024-02-29",
        ),
        *(
            "2025-1-2",
            "3/4/2025",
            " 03/11/2025 ",
            "31/2/2025",
            "1/1/2999",
            "2026-12-04",
            "2026-12-05",
            "2024-13-01",
        ),
        *(
            "2026-12-04T23:59:59.999999999",
            "2025-03-01 08:30",
            "2025-03-01T24:00",
            "2025-03-01T10:00:60",
        ),
        *(
            "2025-03-01T10:00:00Z",
            "2025-03-01T10",
            "2025-03-01\n",
            "２０２５-03-01",
            "2025/03/01",
            "2025-12-31",
        ),
    ],
    "tipo_seguro": [
        *(
            None,
            "",
            " ",
            "coche",
            " Hogar",
            "SALUD ",
            "COCHE\xa0",
            "ſalud",
            "DECESOS",
            "a/b=c%*",
            "null",
            "007",
        ),
        "texto pegado " * 40,
    ],
    "importe_reclamado": [
        *(
            None,
            NAN,
            INF,
            -INF,
            0.0,
            -0.0,
            -12.5,
            0.004,
            0.005,
            1.005,
            2.675,
            -2.675,
            999.99,
            1000.0,
            5000.0,
            5000.01,
        ),
        *(
            10000.0,
            10000.01,
            20000.0,
            30000.0,
            30000.01,
            50000.0,
            100000.0,
            100000.25,
            25000000.0,
            123456789.125,
        ),
    ],
    "dni_asegurado": [
        *(
            None,
            "",
            "12345678",
            "12345678A",
            "12345678z",
            "12345678-Z",
            " 12345678Z",
            "12345678Z\n",
            "1234567Z\n",
        ),
        *("１２３４５６７８Z", "𝟏𝟐𝟑𝟒𝟓𝟔𝟕𝟖Z", "X2345678Z", "00000000T", "12345678Ñ"),
    ],
    "codigo_proveedor": [
        *(None, "", "INVALIDO", "CODIGO_FALSO", "taller_001", "HOSP_001 ", "HOSP_001"),
        "100%s 'x' " * 300,
    ],
}

# Literals that can appear in raw JSON but cannot be represented in typed tables.
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "[]",
        "{}",
        '[ 1.50, "a b" , null ]',
        '{"z": 1e3, "a": {"z": "~x~"}, "z": 2}',
    ),
    *(
        "12345.0",
        "12345.50",
        "1.2345e4",
        "1.23455E4",
        "-0",
        "1e400",
        "99999999999999999999",
        "9223372036854775807",
    ),
    *(
        '"12345"',
        '"+12345.00"',
        '"012345"',
        '"12345.5"',
        '" 12345"',
        '"12345."',
        '"1e3"',
        '"NaN"',
        '"true"',
        '"null"',
    ),
    *(
        '"\\u0048OGAR"',
        '"~"',
        '"12~"',
        '"null~"',
        '"{\\"a\\": 1}"',
        '"ends with \\\\"',
        '"🚗"',
        '"１２３４５"',
    ),
]
INVALID_JSON_LINES = [
    *(
        "",
        " \t ",
        "\xa0",
        "# fin de lote",
        "null",
        "12",
        '"text"',
        "true",
        "{",
        '{"a": 1',
        '{"a": "cut 12}',
        "{}{}",
    ),
    *(
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1}]',
        '{"a": 1},{"end": ""}]}',
        '[1],["end"]]}',
        "{'a': 1}",
        "{a: 1}",
    ),
    *(
        "{1: 2}",
        '{"a": NaN}',
        '{"a": 012}',
        '{"a": 1.}',
        '{"a": 1,}',
        '{"a": [x]}',
        '{"siniestro_id": {x}}',
    ),
    *(
        '{"a": "\\x"}',
        '{"a": "b\\12}',
        '{"a": "tab\there"}',
        '{"a": 1 /* c */}',
        '{"a": truefalse}',
        "[1,]",
        "[] []",
    ),
]


def make_national_id(number: int) -> str:
    return f"{number:08d}{'TRWAGMYFPDXBNJZSQVHLCKE'[number % 23]}"


def make_claim(**overrides) -> dict:
    """Build a claim from valid defaults, with ``overrides`` applied."""
    return {
        "siniestro_id": 12345,
        "fecha_accidente": "2025-03-01",
        "tipo_seguro": "COCHE",
        "importe_reclamado": 1200.5,
        "dni_asegurado": make_national_id(12345678),
        "codigo_proveedor": "TALLER_001",
    } | overrides


def make_timestamp(days: float = 0) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_landed_row(registro_id: int, **overrides) -> dict:
    return {
        "registro_id": registro_id,
        "lote_id": 1,
        "oficina_id": 1,
        "emitido_en": make_timestamp(),
        **make_claim(),
    } | overrides


def make_accepted_row(fila_id: int, **overrides) -> dict:
    return {
        "fila_id": fila_id,
        "oficina_id": 1,
        "aceptado_en": make_timestamp(-30),
        **make_claim(),
    } | overrides


def make_correction_row(cambio_id: int, **overrides) -> dict:
    return {
        "cambio_id": cambio_id,
        "oficina_id": 1,
        "cambiado_en": make_timestamp(),
        "anulado": False,
        **make_claim(),
    } | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(COLUMNS[name]))


def make_table_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the catalog and ``tables`` as Parquet and return the directory path. All other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, (CATALOG | tables).get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "claims_raw": _landed_rows(rng),
        "claims_accepted": _accepted_rows(rng),
        "claim_corrections": _correction_rows(rng),
        "claim_lines": _line_rows(rng),
        "claim_exports": _export_rows(rng),
        "run_trace": _trace_rows(rng),
    }


def _skewed_choice(rng: random.Random, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate shuffled distinct IDs: a contiguous range spanning zero, sparse values and the int64 bounds."""
    ids = [-(2**63), 2**63 - 1, *range(-70, count // 2 - 70)]
    ids += [rng.randrange(10**6, 2**62) for _ in range(count - len(ids))]
    rng.shuffle(ids)
    return ids


def _random_claims(rng: random.Random, count: int) -> list[dict]:
    """Generate claims that often share an ID or accident details. Each edge case appears once in isolation and also at random."""

    def make_base_claim() -> dict:
        provider = _skewed_choice(rng, list(PROVIDERS)[1:])
        return {
            "siniestro_id": _skewed_choice(rng, range(20000, 20000 + count // 5)),
            "fecha_accidente": str(
                date(2024, 12, 20)
                + timedelta(_skewed_choice(rng, [0, *range(-800, 90, 5), -365, -31]))
            ),
            "tipo_seguro": PROVIDERS[provider],
            "importe_reclamado": _skewed_choice(
                rng, [1500.0, round(rng.lognormvariate(7.5, 1.2), 2)]
            ),
            "dni_asegurado": make_national_id(_skewed_choice(rng, range(5, 60))),
            "codigo_proveedor": provider,
        }

    claims = [
        make_base_claim() | {field: value}
        for field, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    while len(claims) < count:
        claims.append(
            make_base_claim()
            | {
                field: rng.choice(values)
                for field, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.07
            }
        )
    rng.shuffle(claims)
    return claims


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random, start_day: int, end_day: int) -> datetime:
    """Return a timestamp at, just before or just after a UTC midnight, with frequent ties between calls."""
    return make_timestamp(rng.randrange(start_day, end_day, 31)) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1_500_000])
    )


def _landed_rows(rng: random.Random) -> list[dict]:
    claims = [make_claim(tipo_seguro="coche"), *_random_claims(rng, 600)]
    rows = [
        make_landed_row(
            record_id,
            lote_id=_skewed_choice(rng, range(12)),
            oficina_id=_skewed_choice(rng, range(4)),
            **fields,
        )
        | {
            "emitido_en": (
                _random_timestamp(rng, 0, 300)
                if record_id % 2
                else _random_timestamp(rng, 0, 40)
            )
        }
        for record_id, fields in zip(_ids(rng, len(claims)), claims)
    ]
    transitive_duplicates = [
        make_landed_row(
            5000 + n,
            siniestro_id=70000 + n // 2,
            importe_reclamado=100.0 + (n + 1) // 2,
        )
        for n in range(120)
    ]
    single_reject_batch = [
        make_landed_row(
            6000 + n, lote_id=99, oficina_id=9, siniestro_id=80000 + n if n else None
        )
        for n in range(32)
    ]
    return _with_duplicates(
        rng,
        rows
        + transitive_duplicates
        + single_reject_batch
        + [make_landed_row(7000, oficina_id=9, emitido_en=make_timestamp(70))],
    )


def _accepted_rows(rng: random.Random) -> list[dict]:
    claims = _random_claims(rng, 700)
    claims += [make_claim(tipo_seguro="IGUAL", importe_reclamado=0.1)] * 30
    claims += [
        make_claim(tipo_seguro="PLANO", importe_reclamado=amount)
        for amount in [3000.0] * 40 + [2990.0, 5.0]
    ]
    claims += [
        make_claim(tipo_seguro="UNICO"),
        make_claim(tipo_seguro="VACIO", importe_reclamado=NAN),
    ]
    claims += [
        make_claim(fecha_accidente="2024-02-30", importe_reclamado=amount)
        for amount in (5000.0, 7000.0, INF, NAN)
    ]
    return [
        make_accepted_row(
            row_id,
            oficina_id=_skewed_choice(rng, range(4)),
            aceptado_en=_random_timestamp(rng, -1096 - 310, 100),
            **fields,
        )
        for row_id, fields in zip(_ids(rng, len(claims)), claims)
    ]


def _correction_rows(rng: random.Random) -> list[dict]:
    rows = []
    for change_id, fields in zip(_ids(rng, 250), _random_claims(rng, 250)):
        if rng.random() < 0.15:
            fields = dict.fromkeys(fields) | {
                "siniestro_id": fields["siniestro_id"],
                "anulado": True,
            }
        rows.append(
            make_correction_row(
                change_id,
                oficina_id=_skewed_choice(rng, range(6)),
                cambiado_en=_random_timestamp(rng, -11, 100),
                **fields,
            )
        )
    return _with_duplicates(rng, rows)


def _json_objects(rng: random.Random, count: int) -> list[str]:
    def format_object(pairs) -> str:
        whitespace = rng.choice([" ", " ", " ", "", " \t"])
        return (
            "{"
            + f",{whitespace}".join(
                f'"{key}":{whitespace}{value}' for key, value in pairs
            )
            + "}"
        )

    def encode_fields(fields: dict) -> list[tuple[str, str]]:
        return [
            (key, json.dumps(value, ensure_ascii=rng.random() < 0.5))
            for key, value in fields.items()
        ]

    valid_pairs = encode_fields(make_claim())
    objects = [
        format_object(encode_fields(fields)) for fields in _random_claims(rng, count)
    ]
    objects += [
        format_object((dict(valid_pairs) | {key: value}).items())
        for key, _ in valid_pairs
        for value in EDGE_CASE_JSON_VALUES
    ]
    objects += [
        format_object(pair for pair in valid_pairs if pair != omitted_pair)
        for omitted_pair in valid_pairs
    ]
    extra_pairs = [("end", '""'), ("a\\u00f1o", "1"), ("Tipo_Seguro", "2"), ("", "[]")]
    extra_pairs += [("nota", '"' + 'a\\"b ' * 9000 + '"')]
    extra_pairs += [
        ("perito", '{"tipo_seguro": "MIXTO"}'),
        ("importe_reclamado", "-1"),
        ("tipo_\\u0073eguro", "null"),
    ]
    objects += [
        format_object(pairs)
        for extra in extra_pairs
        for pairs in ([*valid_pairs, extra], [extra, *valid_pairs])
    ]
    return [
        *objects,
        format_object(reversed(valid_pairs)),
        f" \t{format_object(valid_pairs)}\t ",
        "{}",
    ]


def _line_rows(rng: random.Random) -> list[dict]:
    texts = [
        *_json_objects(rng, 300),
        *INVALID_JSON_LINES,
        f"[{json.dumps(make_claim())}]",
    ]
    texts_with_ids = zip(_ids(rng, len(texts)), texts)
    return [
        {
            "linea_id": line_id,
            "fichero_id": _skewed_choice(rng, range(-2, 6)),
            "texto": text,
        }
        for line_id, text in texts_with_ids
    ]


def _export_rows(rng: random.Random) -> list[dict]:
    elements = [
        text
        for text in _json_objects(rng, 150)
        if "NaN" not in text and "Infinity" not in text
    ]
    elements += EDGE_CASE_JSON_VALUES
    rng.shuffle(elements)
    files = [
        "[\r\n  " + ",\r\n  ".join(elements[start : start + 40]) + "\r\n]\r\n"
        for start in range(0, 400, 40)
    ]
    files += [
        *INVALID_JSON_LINES,
        "[]",
        " [ ] ",
        "[[]]",
        "[null]",
        json.dumps(make_claim()),
        files[0][:200],
        files[1] + "x",
    ]
    return [
        {"exportacion_id": export_id, "contenido": text}
        for export_id, text in enumerate(files)
    ]


def _trace_rows(rng: random.Random) -> list[dict]:
    reasons = [
        None,
        {"motivo": None, "total": 2},
        {"motivo": "DNI", "total": None},
        {"motivo": "dni ٣", "total": 0},
    ]
    reasons += [
        {"motivo": f"Fecha 2027-0{month}-11 futura", "total": month} for month in (1, 2)
    ]
    phases = [
        {"fase": "ingesta", "registros_generados": 10},
        {
            "fase": "validacion",
            "registros_entrada": 10,
            "registros_validos": 8,
            "registros_invalidos": 2,
        },
        {
            "fase": "transformacion_delta",
            "registros_entrada": 8,
            "registros_salida": 8,
            "delta_version": 0,
        },
    ]
    rows = []
    for _ in range(120):
        office_id = _skewed_choice(rng, range(8))
        for phase in [*phases, {"fase": "INGESTA"}]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                entry = {
                    key: rng.choice([None, 7]) if rng.random() < 0.05 else value
                    for key, value in phase.items()
                }
                entry["motivos_rechazo"] = rng.choice(
                    [None, rng.sample(reasons, rng.randrange(4))]
                )
                common_fields = {
                    "fase": phase["fase"],
                    "oficina_id": office_id,
                    "anotado_en": _random_timestamp(rng, 0, 400),
                }
                rows.append(
                    entry
                    | common_fields
                    | {"estado": "ok", "traza_id": 3 * len(rows) - 100}
                )
    rng.shuffle(rows)
    return rows
