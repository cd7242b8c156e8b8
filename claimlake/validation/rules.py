"""Declarative validation rules.

Each field reports only its first failing rule, and an error in one field never masks another. Conditions
and message arguments are Spark SQL expressions over the six claim fields and these derived columns:

=============  ===========================================================================
``_as_of``     the latest allowed accident date
``_day``       the accident date; null if it cannot be parsed
``_cap``       the maximum amount for the claim's type; null if the type is unknown
``_approved``  true if the provider is approved for the claim's type, else null
``_letter``    the expected check letter; null if the national ID is malformed
``_amount``    the amount as text (message arguments only)
``_types``     the list of the catalog's types as text (message arguments only)
``_json``      a struct with the JSON type of each field (claims read from JSON only)
=============  ===========================================================================
"""

from dataclasses import dataclass

from claimlake.functions import national_id
from claimlake.schemas import CLAIM_FIELDS

LEAST_ID, GREATEST_ID = 10000, 99999


@dataclass(frozen=True)
class Rule:
    """A validation rule that reports an error of type ``kind`` on ``field`` when ``broken_when`` is true.

    ``arguments`` fill the %s placeholders in ``message``; ``limit`` is the name and SQL value of the violated bound.
    """

    field: str
    kind: str
    broken_when: str
    message: str
    arguments: tuple[str, ...] = ()
    limit: tuple[str, str] | None = None

    @property
    def wording(self) -> str:
        """The message with its arguments elided, used to group the rule's errors in the trace."""
        return self.message.replace("%s", "…")


# Generic message templates by error type, shared by all fields.
_ERROR_MESSAGES = {
    "missing": "Field required",
    "int_type": "Input should be a valid integer",
    "int_parsing": "Input should be a valid integer, unable to parse string as an integer",
    "int_from_float": "Input should be a valid integer, got a number with a fractional part",
    "float_type": "Input should be a valid number",
    "float_parsing": "Input should be a valid number, unable to parse string as a number",
    "datetime_type": "Input should be a valid datetime",
    "datetime_parsing": "Input should be a valid datetime, got a number",
    "datetime_from_date_parsing": "Input should be a valid datetime or date",
    "string_type": "Input should be a valid string",
    "greater_than": "Input should be greater than {}",
    "greater_than_equal": "Input should be greater than or equal to {}",
    "less_than_equal": "Input should be less than or equal to {}",
    "string_too_short": "String should have at least {} characters",
    "string_too_long": "String should have at most {} characters",
}


def _schema_rule(field: str, error_type: str, error_condition: str) -> Rule:
    return Rule(field, error_type, error_condition, _ERROR_MESSAGES[error_type])


def _range_rule(
    field: str, error_type: str, error_condition: str, bound_name: str, bound: int
) -> Rule:
    return Rule(
        field,
        error_type,
        error_condition.format(bound),
        _ERROR_MESSAGES[error_type].format(bound),
        limit=(bound_name, str(bound)),
    )


def business_rule(
    field: str,
    error_condition: str,
    message: str,
    *message_args: str,
    at_most: str | None = None,
) -> Rule:
    """Create a business rule with an error message intended for the offices that must correct the claim."""
    limit = ("le", at_most) if at_most else None
    return Rule(
        field,
        "value_error",
        error_condition,
        f"Value error, {message}",
        message_args,
        limit,
    )


CLAIM_RULES = (
    _schema_rule("siniestro_id", "int_type", "siniestro_id IS NULL"),
    _range_rule(
        "siniestro_id", "greater_than_equal", "siniestro_id < {}", "ge", LEAST_ID
    ),
    _range_rule(
        "siniestro_id", "less_than_equal", "siniestro_id > {}", "le", GREATEST_ID
    ),
    _schema_rule("fecha_accidente", "datetime_type", "fecha_accidente IS NULL"),
    _schema_rule("fecha_accidente", "datetime_from_date_parsing", "_day IS NULL"),
    business_rule(
        "fecha_accidente",
        "_day > _as_of",
        "Fecha %s no puede ser futura",
        "_day",
        at_most="_as_of",
    ),
    _schema_rule("tipo_seguro", "string_type", "tipo_seguro IS NULL"),
    business_rule(
        "tipo_seguro",
        "_cap IS NULL",
        "Tipo de seguro '%s' no válido. Debe ser %s",
        "tipo_seguro",
        "_types",
    ),
    _schema_rule("importe_reclamado", "float_type", "importe_reclamado IS NULL"),
    _range_rule(
        "importe_reclamado",
        "greater_than",
        "importe_reclamado <= {} OR isnan(importe_reclamado)",
        "gt",
        0,
    ),
    business_rule(
        "importe_reclamado",
        "importe_reclamado > _cap",
        "Importe %s€ excede el máximo para %s (%s€)",
        "_amount",
        "tipo_seguro",
        "floor(_cap)",
        at_most="floor(_cap)",
    ),
    _schema_rule("dni_asegurado", "string_type", "dni_asegurado IS NULL"),
    _range_rule(
        "dni_asegurado",
        "string_too_short",
        "length(dni_asegurado) < {}",
        "min_length",
        national_id.LENGTH,
    ),
    _range_rule(
        "dni_asegurado",
        "string_too_long",
        "length(dni_asegurado) > {}",
        "max_length",
        national_id.LENGTH,
    ),
    business_rule(
        "dni_asegurado",
        "_letter IS NULL",
        "DNI '%s' no tiene formato válido (8 números + letra)",
        "dni_asegurado",
    ),
    business_rule(
        "dni_asegurado",
        "NOT endswith(dni_asegurado, _letter)",
        "Letra del DNI '%s' incorrecta. Debería ser %s",
        "right(dni_asegurado, 1)",
        "_letter",
    ),
    business_rule(
        "codigo_proveedor",
        "codigo_proveedor IS NOT NULL AND _cap IS NOT NULL AND _approved IS NULL",
        "Código '%s' no válido para seguro %s",
        "codigo_proveedor",
        "tipo_seguro",
    ),
)

# Presence and type checks for JSON fields, applied before the value checks. The provider is the only optional field.
JSON_RULES = (
    *(
        _schema_rule(name, "missing", f"_json.{name} = 'missing'")
        for name in CLAIM_FIELDS
        if name != "codigo_proveedor"
    ),
    _schema_rule(
        "siniestro_id",
        "int_from_float",
        "siniestro_id IS NULL AND _json.siniestro_id = 'number'",
    ),
    _schema_rule(
        "siniestro_id",
        "int_parsing",
        "siniestro_id IS NULL AND _json.siniestro_id = 'string'",
    ),
    _schema_rule("siniestro_id", "int_type", "siniestro_id IS NULL"),
    _schema_rule(
        "fecha_accidente", "datetime_parsing", "_json.fecha_accidente = 'number'"
    ),
    _schema_rule(
        "fecha_accidente", "datetime_type", "_json.fecha_accidente != 'string'"
    ),
    _schema_rule("tipo_seguro", "string_type", "_json.tipo_seguro != 'string'"),
    _schema_rule(
        "importe_reclamado",
        "float_parsing",
        "importe_reclamado IS NULL AND _json.importe_reclamado = 'string'",
    ),
    _schema_rule("importe_reclamado", "float_type", "importe_reclamado IS NULL"),
    _schema_rule("dni_asegurado", "string_type", "_json.dni_asegurado != 'string'"),
    _schema_rule(
        "codigo_proveedor",
        "string_type",
        "_json.codigo_proveedor NOT IN ('string', 'null', 'missing')",
    ),
)
