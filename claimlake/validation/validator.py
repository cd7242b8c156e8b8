"""Apply validation rules to claims. Rows are validated independently, so this needs no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import dates, money, national_id
from claimlake.operators.projection import with_columns_once
from claimlake.schemas import CLAIM_FIELDS
from claimlake.validation.catalog import Catalog
from claimlake.validation.rules import CLAIM_RULES, JSON_RULES, Rule

# Error location and message reported when a record is not a single JSON object.
WHOLE_RECORD = "json"
UNREADABLE = "Input should be one JSON object"


@dataclass(frozen=True)
class Validator:
    """Validate claims against ``rules`` and a catalog. Accident dates after ``as_of`` count as future dates.

    Batch jobs set ``as_of`` once so that all outputs are consistent. Long-running streams leave it as None to
    use each micro-batch's UTC date, which Spark preserves when it replays the batch.
    """

    catalog: Catalog
    as_of: date | None
    rules: Sequence[Rule] = CLAIM_RULES

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, as_of: date | None) -> Validator:
        """Create a validator with the default rules and the catalog in ``data_dir``."""
        return cls(Catalog.read(spark, data_dir), as_of)

    def check(self, claims: DataFrame) -> DataFrame:
        """Validate claims, adding ``valido`` and the intermediate columns used by the rest of this module.

        Claims parsed from JSON are also checked for missing fields and incorrect JSON types.
        """
        derived_cols = {
            "_day": dates.day_with_optional_time(F.col("fecha_accidente")),
            "_letter": national_id.expected_check_letter(F.col("dni_asegurado")),
        }
        enriched_df = with_columns_once(self.catalog.look_up(claims), derived_cols)
        as_of = (
            F.expr(f"DATE '{self.as_of}'")
            if self.as_of
            else dates.utc_day(F.current_timestamp())
        )
        return with_rule_violations(
            enriched_df.withColumn("_as_of", as_of), self._rules_for(claims)
        )

    def valid(self, claims: DataFrame) -> DataFrame:
        """Return the claims that pass every rule, with the accident date truncated to the day."""
        return filter_valid(self.check(claims)).select(*claims.columns)

    def with_errors(self, checked_df: DataFrame) -> DataFrame:
        """Add ``errores``, with each failing field's error type, name (loc), message (msg), value (input) and limit (ctx).

        The value comes from the ``_input`` struct when the reader preserved the raw input there.
        """
        source_prefix = "_input." if _is_from_json(checked_df) else ""
        rules_by_field = _group_rules_by_field(self._rules_for(checked_df))
        errors = F.array_compact(
            F.array(
                *[
                    F.when(
                        has_field_error(field),
                        _build_error_struct(field, field_rules, source_prefix),
                    )
                    for field, field_rules in rules_by_field
                ]
            )
        )
        if _is_from_json(checked_df):
            invalid_json_sql = f"'json_invalid' AS type, array('{WHOLE_RECORD}') AS loc, '{UNREADABLE}' AS msg"
            record_errors = F.expr(
                f"array(struct({invalid_json_sql}, texto AS input, NULL::map<string, string> AS ctx))"
            )
            errors = F.when(F.col("_is_object"), errors).otherwise(record_errors)
        message_cols = {
            "_amount": money.shortest_text(F.col("importe_reclamado")),
            "_types": F.lit(str(list(self.catalog.lines_of_business))),
        }
        return (
            checked_df.withColumns(message_cols)
            .withColumn("errores", errors)
            .drop(*message_cols)
        )

    def reasons(self, from_json: bool = False) -> list[tuple[str, str]]:
        """Return every possible rejection reason as a (field, message) pair, without the offending values."""
        rules = (*JSON_RULES, *self.rules) if from_json else self.rules
        field_reasons = [
            (field, rule.wording)
            for field, field_rules in _group_rules_by_field(rules)
            for rule in field_rules
        ]
        return [(WHOLE_RECORD, UNREADABLE)] * from_json + list(
            dict.fromkeys(field_reasons)
        )

    def reason_numbers(self, checked_df: DataFrame) -> Column:
        """Return a claim's rejection reasons as indices into `reasons`, or null for a valid claim."""
        reasons = self.reasons(_is_from_json(checked_df))
        index_exprs = [
            _violation_case_sql(
                field,
                field_rules,
                lambda rule: str(reasons.index((rule.field, rule.wording))),
            )
            for field, field_rules in _group_rules_by_field(self._rules_for(checked_df))
        ]
        invalid_json_clause = (
            "WHEN NOT _is_object THEN array(0)" if _is_from_json(checked_df) else ""
        )
        return F.expr(
            f"CASE {invalid_json_clause} WHEN NOT valido THEN array({', '.join(index_exprs)}) END"
        )

    def _rules_for(self, claims: DataFrame) -> Sequence[Rule]:
        return (*JSON_RULES, *self.rules) if _is_from_json(claims) else self.rules


def with_rule_violations(claims: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``valido`` and, for each field, the index of the first violated rule (null if there is none)."""
    violation_exprs = [
        f"CASE {' '.join(f'WHEN {rule.broken_when} THEN {n}' for n, rule in enumerate(field_rules))} END AS _broken_{field}"
        for field, field_rules in _group_rules_by_field(rules)
    ]
    is_valid = " AND ".join(f"_broken_{field} IS NULL" for field in CLAIM_FIELDS)
    return claims.selectExpr("*", *violation_exprs).withColumn(
        "valido", F.expr(is_valid)
    )


def filter_valid(checked_df: DataFrame) -> DataFrame:
    """Return the claims that passed validation, with the accident date truncated to the day."""
    return checked_df.filter("valido").withColumn(
        "fecha_accidente", F.substring("fecha_accidente", 1, 10)
    )


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the claims that failed validation."""
    return checked_df.filter("NOT valido")


def has_field_error(field: str) -> Column:
    """Return whether ``field`` violates a rule in a checked claim."""
    return F.expr(f"_broken_{field} IS NOT NULL")


def failing_fields() -> Column:
    """Return the names of a checked claim's failing fields, in schema order."""
    name_exprs = (
        f"if(_broken_{field} IS NULL, array(), array('{field}'))"
        for field in CLAIM_FIELDS
    )
    return F.expr(f"concat({', '.join(name_exprs)})")


def error_locations(checked_df: DataFrame) -> Column:
    """Return `failing_fields`, or only WHOLE_RECORD for JSON input that is not a single object."""
    if not _is_from_json(checked_df):
        return failing_fields()
    return F.when(F.col("_is_object"), failing_fields()).otherwise(
        F.lit([WHOLE_RECORD])
    )


def explode_error_kinds(
    checked_df: DataFrame, rules: Sequence[Rule], *passthrough_cols: str
) -> DataFrame:
    """Return one row per checked claim and failing field, with ``passthrough_cols``, ``campo`` and ``tipo_error``."""
    kind_exprs = [
        f"'{field}', {_violation_case_sql(field, field_rules, _kind_sql)}"
        for field, field_rules in _group_rules_by_field(rules)
    ]
    stack_expr = (
        f"stack({len(kind_exprs)}, {', '.join(kind_exprs)}) AS (campo, tipo_error)"
    )
    return (
        filter_rejected(checked_df)
        .selectExpr(*passthrough_cols, stack_expr)
        .filter("tipo_error IS NOT NULL")
    )


def _is_from_json(claims: DataFrame) -> bool:
    return "_json" in claims.columns


def _group_rules_by_field(rules: Sequence[Rule]) -> list[tuple[str, list[Rule]]]:
    if {rule.field for rule in rules} != set(CLAIM_FIELDS):
        raise ValueError(
            f"rules must cover exactly the fields {', '.join(CLAIM_FIELDS)}"
        )
    return [
        (field, [rule for rule in rules if rule.field == field])
        for field in CLAIM_FIELDS
    ]


def _violation_case_sql(
    field: str, rules: Sequence[Rule], rule_to_sql: Callable[[Rule], str]
) -> str:
    return f"CASE _broken_{field} {' '.join(f'WHEN {n} THEN {rule_to_sql(rule)}' for n, rule in enumerate(rules))} END"


def _build_error_struct(
    field: str, rules: Sequence[Rule], source_prefix: str
) -> Column:
    kind, message, limit = (
        _violation_case_sql(field, rules, rule_to_sql)
        for rule_to_sql in (_kind_sql, _message_sql, _limit_sql)
    )
    value = f"string({source_prefix}{field})"
    return F.expr(
        f"struct({kind} AS type, array('{field}') AS loc, {message} AS msg, {value} AS input, {limit} AS ctx)"
    )


def _kind_sql(rule: Rule) -> str:
    return _quote_sql_string(rule.kind)


def _message_sql(rule: Rule) -> str:
    prefix, *fragments = map(_quote_sql_string, rule.message.split("%s"))
    concat_args = (
        f", string({argument}), {text}"
        for argument, text in zip(rule.arguments, fragments, strict=True)
    )
    return f"concat_ws('', {prefix}{''.join(concat_args)})"


def _limit_sql(rule: Rule) -> str:
    return (
        f"map({_quote_sql_string(rule.limit[0])}, string({rule.limit[1]}))"
        if rule.limit
        else "NULL::map<string, string>"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
