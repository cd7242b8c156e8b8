"""Pure Python reference implementations for the plans that have no SQL equivalent."""

import json
import math
import re
from datetime import date, time
from decimal import Decimal

from claimlake.plans.inputs import CLOSING_DATE
from claimlake.schemas import CLAIM_FIELDS
from tests.odd_tables import make_national_id
from tests.support import read_table_rows

INVALID_JSON = object()
TEXT_FIELDS = ("fecha_accidente", "tipo_seguro", "dni_asegurado", "codigo_proveedor")


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonObject(tuple):
    """A JSON object stored as (key, value) pairs, including duplicate keys."""


def parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
            object_pairs_hook=JsonObject,
        )
    except ValueError:
        return INVALID_JSON


def json_type(value) -> str:
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        JsonObject: "object",
    }
    return type_names[type(value)]


def json_text(value) -> str:
    if isinstance(value, JsonObject):
        return (
            "{"
            + ",".join(f"{json_text(key)}:{json_text(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def declared_fields(record) -> dict:
    """Return the six claim fields as parsed with the declared schema."""
    raw_fields = dict(record) if isinstance(record, JsonObject) else {}
    typed_fields = dict.fromkeys(CLAIM_FIELDS)
    for name, value in raw_fields.items():
        if name in TEXT_FIELDS and value is not None:
            typed_fields[name] = value if type(value) is str else json_text(value)
        elif name == "importe_reclamado" and isinstance(value, JsonNumber):
            typed_fields[name] = float(value)
        elif (
            name == "siniestro_id"
            and isinstance(value, JsonNumber)
            and re.fullmatch(r"-?\d+", value)
        ):
            typed_fields[name] = int(value) if -(2**63) <= int(value) < 2**63 else None
    return typed_fields


def coerce_number(value) -> Decimal | None:
    is_plain_decimal = type(value) is str and re.fullmatch(
        r"[+-]?\d+(\.\d+)?", value, re.ASCII
    )
    return (
        Decimal(value)
        if isinstance(value, JsonNumber | bool) or is_plain_decimal
        else None
    )


def find_schema_errors(record: JsonObject) -> dict[str, str]:
    raw_fields, errors = dict(record), {}
    for name in CLAIM_FIELDS:
        value_type = json_type(raw_fields.get(name))
        number = coerce_number(raw_fields.get(name))
        if name == "codigo_proveedor" and value_type == "null":
            continue
        if name not in raw_fields:
            errors[name] = "missing"
        elif name == "siniestro_id" and (
            number is None or number != number.to_integral_value()
        ):
            errors[name] = {"number": "int_from_float", "string": "int_parsing"}.get(
                value_type, "int_type"
            )
        elif name == "importe_reclamado" and number is None:
            errors[name] = "float_parsing" if value_type == "string" else "float_type"
        elif name == "fecha_accidente" and value_type != "string":
            errors[name] = (
                "datetime_parsing" if value_type == "number" else "datetime_type"
            )
        elif name in TEXT_FIELDS and value_type != "string":
            errors[name] = "string_type"
    return errors


def parse_date(text, with_time: bool = False) -> date | None:
    pattern = r"(\d{4}-\d\d-\d\d)" + (
        r"(?:[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?))?" if with_time else "()"
    )
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        time.fromisoformat(match[2] or "00:00")
        return date.fromisoformat(match[1])
    except (TypeError, ValueError):
        return None


class ReferenceValidator:
    """Validate a parsed record against the catalog in a data directory and return its failing fields."""

    def __init__(self, data_dir):
        self.caps = {
            row["tipo_seguro"]: row["importe_maximo"]
            for row in read_table_rows(data_dir, "insurance_types")
        }
        self.served = {
            row["codigo_proveedor"]: row["tipo_seguro"]
            for row in read_table_rows(data_dir, "providers")
        }

    def __call__(self, record) -> list[str]:
        if not isinstance(record, JsonObject):
            return ["json"]
        raw_fields = dict(record)
        schema_errors = find_schema_errors(record)
        insurance_type = (
            None if "tipo_seguro" in schema_errors else raw_fields["tipo_seguro"]
        )
        field_checks = {
            "siniestro_id": lambda value: 10000 <= coerce_number(value) <= 99999,
            "fecha_accidente": lambda value: (
                parse_date(value, with_time=True) or date.max
            )
            <= CLOSING_DATE,
            "tipo_seguro": lambda value: value in self.caps,
            "importe_reclamado": lambda value: 0
            < float(coerce_number(value))
            <= self.caps.get(insurance_type, math.inf),
            "dni_asegurado": lambda value: re.match("[0-9]{8}", value)
            and value == make_national_id(int(value[:8])),
            "codigo_proveedor": lambda value: value is None
            or insurance_type not in self.caps
            or self.served.get(value) == insurance_type,
        }
        return [
            name
            for name in CLAIM_FIELDS
            if name in schema_errors or not field_checks[name](raw_fields.get(name))
        ]


def read_nonblank_lines(data_dir) -> list[dict]:
    """Return the non-blank archived lines in file order, each with its parsed ``record``."""
    lines = sorted(
        read_table_rows(data_dir, "claim_lines"),
        key=lambda line: (line["fichero_id"], line["linea_id"]),
    )
    return [
        line | {"record": parse_json(line["texto"])}
        for line in lines
        if line["texto"].strip(" \t")
    ]


def silver_rows(data_dir) -> list[dict]:
    """Return the usable accepted claims, with ``tipo_seguro`` normalized and the parsed accident date in ``dia``."""
    rows = []
    for row in read_table_rows(data_dir, "claims_accepted"):
        if (
            row["siniestro_id"] is not None
            and 0 < (row["importe_reclamado"] or 0) < math.inf
        ):
            insurance_type = (
                row["tipo_seguro"] and row["tipo_seguro"].strip(" ").upper()
            )
            rows.append(
                row
                | {
                    "tipo_seguro": insurance_type,
                    "dia": parse_date(row["fecha_accidente"]),
                }
            )
    return rows


def group_rows(rows, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def components(nodes, edges) -> list[set]:
    """Return the connected components of ``nodes``. Each edge is a collection of any number of connected nodes."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        merged = set().union(*(component_by_node[node] for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {min(members): members for members in component_by_node.values()}.values()
    )
