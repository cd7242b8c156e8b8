"""Validation of claims received as JSON text, where fields can also be missing or have the wrong type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.projection import with_columns_once
from claimlake.schemas import CLAIM_TYPES, DELIVERY_TYPES, ERRORS_TYPE
from claimlake.sources import claim_json
from claimlake.sources.json_files import has_content, read_json_lines
from claimlake.validation import validator as checks
from claimlake.validation.metrics import REASONS_COLUMN
from claimlake.validation.rules import JSON_RULES
from claimlake.validation.validator import Validator

EVIDENCE = "evidencia"

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_NONZERO_FRACTION_PATTERN = r"\.0*+[1-9][0-9]*+\z"
_ID_CLAMP_LIMIT = 1e18


def check_records(validator: Validator, records: DataFrame) -> DataFrame:
    """Validate parsed JSON records, adding the six typed fields, ``valido``, failing fields (campos) and REASONS_COLUMN.

    Only rejected records retain their raw text and intermediate columns, in the ``evidencia`` struct, which
    `build_quarantine_records` uses to format error messages.
    """
    validated = validator.check(_with_typed_fields(records))
    evidence_columns = [
        "texto",
        *(
            name
            for name in validated.columns
            if name.startswith("_") and name not in records.columns
        ),
    ]
    evidence_columns += claim_json.WORKING_COLUMNS
    return validated.select(
        *[name for name in validated.columns if name not in evidence_columns],
        checks.error_locations(validated).alias("campos"),
        validator.reason_numbers(validated).alias(REASONS_COLUMN),
        F.expr(f"if(valido, NULL, struct({', '.join(evidence_columns)}))").alias(
            EVIDENCE
        ),
    )


def build_quarantine_records(validator: Validator, validated: DataFrame) -> DataFrame:
    """Build a quarantine record for each rejected record: file, index, raw claim ID, errors and raw text."""
    rejected = validator.with_errors(
        checks.filter_rejected(validated).select("*", f"{EVIDENCE}.*")
    )
    return rejected.selectExpr(
        "fichero",
        "indice",
        "_input.siniestro_id",
        "errores",
        "texto AS datos_originales",
    )


def parse_landed_records(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines (texto) into landed records that a `Validator` checks the same way as file input.

    Supports batch and streaming input. Malformed lines also produce records. Delivery fields are optional and are null
    when missing or unparseable.
    """
    records = _with_typed_fields(
        claim_json.parse_lines(lines.filter(has_content(F.col("texto"))))
    )
    with_delivery_fields = records.select(
        "*", F.json_tuple("texto", *DELIVERY_TYPES).alias(*DELIVERY_TYPES)
    )
    typed_columns = {
        name: F.when(F.col("_is_object"), F.col(name).try_cast(data_type))
        for name, data_type in DELIVERY_TYPES.items()
    }
    return with_delivery_fields.withColumns(typed_columns)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read records produced by `build_quarantine_records` from ``path``."""
    schema = f"fichero string, indice bigint, siniestro_id string, errores {ERRORS_TYPE}, datos_originales string"
    return read_json_lines(spark, path, schema)


def schema_errors(lines: DataFrame) -> DataFrame:
    """Return the missing, null and wrongly typed fields (linea_id, campo, tipo_error) of lines that are JSON objects."""
    candidate_lines = lines.filter(
        ~F.col("texto").rlike(claim_json.WELL_TYPED_LINE_PATTERN)
    )
    objects = claim_json.parse_lines(candidate_lines).filter("_is_object")
    return checks.explode_error_kinds(
        checks.with_rule_violations(_with_typed_fields(objects), JSON_RULES),
        JSON_RULES,
        "linea_id",
    )


def _with_json_rules(validator: Validator) -> Validator:
    return replace(validator, rules=(*JSON_RULES, *validator.rules))


def _with_typed_fields(records: DataFrame) -> DataFrame:
    """Add the six claim fields with their declared types, using null where the JSON value cannot be coerced."""
    parsers = {
        "bigint": _parse_integer,
        "double": _parse_number,
        "string": _parse_string,
    }
    return with_columns_once(
        records,
        {name: parsers[data_type](name) for name, data_type in CLAIM_TYPES.items()},
    )


def _parse_string(field: str) -> Column:
    return F.expr(f"if(_json.{field} = 'string', _input.{field}, NULL)")


def _parse_number(field: str) -> Column:
    """Parse a field as a double, also accepting the quoted plain decimals and booleans (1/0) that legacy systems send."""
    json_type = F.col(f"_json.{field}")
    text = F.col(f"_input.{field}")
    is_numeric = (json_type == "number") | text.rlike(_PLAIN_DECIMAL_PATTERN)
    return F.when(is_numeric, text.try_cast("double")).when(
        json_type == "boolean", (text == "true").cast("double")
    )


def _parse_integer(field: str) -> Column:
    """Parse a field as a bigint, clamping huge values so that they fail the range check rather than parsing."""
    number = _parse_number(field)
    text = F.col(f"_input.{field}")
    clamped = F.greatest(
        F.least(number, F.lit(_ID_CLAMP_LIMIT)), F.lit(-_ID_CLAMP_LIMIT)
    )
    is_integral = ~text.rlike(_NONZERO_FRACTION_PATTERN) & (F.rint(number) == number)
    integer_literal = F.when(
        F.col(f"_json.{field}") == "number", text.try_cast("bigint")
    )
    return F.coalesce(integer_literal, F.when(is_integral, clamped.cast("bigint")))
